"""Explicit schemas for every layer. The library never infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
COUNT = LongType()
REAL = DoubleType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
GRAND_TOTAL = DecimalType(30, 2)
AVERAGE = DecimalType(14, 6)
BASELINE = DecimalType(18, 10)
RATIO = DecimalType(21, 2)


def columns(*base_schemas: StructType, **extra_fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``extra_fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in extra_fields.items()]
    )


# Inputs.
CLAIM = columns(
    claim_id=TEXT,
    patient_id=TEXT,
    provider_id=TEXT,
    procedure_code=TEXT,
    procedure_desc=TEXT,
    billed_amount=REAL,
    submitted_at=TEXT,
)
MESSAGE = columns(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    partition_no=IntegerType(),
    msg_offset=COUNT,
    received_at=TIMESTAMP,
)
LINE_ID = columns(file_name=TEXT, line_no=COUNT)
LANDING_LINE = columns(LINE_ID, landed_at=TIMESTAMP, line_text=TEXT)
EXPORT_LINE = columns(LINE_ID, exported_at=TIMESTAMP, line_text=TEXT)
CORRECTION = columns(
    correction_id=COUNT, claim_id=TEXT, billed_amount=REAL, corrected_at=TIMESTAMP
)
AUDIT = columns(audit_id=COUNT, claim_id=TEXT, audited_on=DATE, is_inflated=FLAG)
PROCEDURE = columns(
    procedure_code=TEXT, procedure_desc=TEXT, min_price=REAL, max_price=REAL
)

# Bronze and silver.
BRONZE = columns(CLAIM, submitted_date=DATE)
TRACED_BRONZE = columns(BRONZE, ingest_path=TEXT)
REJECTED_CLAIM = columns(CLAIM, reason=TEXT)
SILVER = columns(
    claim_id=TEXT,
    provider_id=TEXT,
    patient_id=TEXT,
    procedure_code=TEXT,
    procedure_desc=TEXT,
    billed_amount=AMOUNT,
    submitted_at=TIMESTAMP,
)

# Gold.
PROVIDER = columns(
    provider_id=TEXT,
    total_claims=COUNT,
    total_billed=TOTAL,
    avg_billed_amount=AVERAGE,
    first_claim_at=TIMESTAMP,
    most_recent_claim_at=TIMESTAMP,
)
DAILY_METRICS = columns(
    claims_count=COUNT,
    total_billed=TOTAL,
    avg_billed_amount=AVERAGE,
    rolling_7day_avg_billed=BASELINE,
    is_billing_spike=FLAG,
)
DAILY_BILLING = columns(columns(provider_id=TEXT, claim_date=TIMESTAMP), DAILY_METRICS)
ALERT_HISTORY = columns(
    provider_id=TEXT,
    claim_date=DATE,
    first_run=COUNT,
    last_run=COUNT,
    flagged_runs=COUNT,
    first_flagged_on=DATE,
    first_avg_billed=AVERAGE,
    first_baseline=BASELINE,
    is_standing=FLAG,
)

# Serving.
LOAD_ORIGIN = columns(LINE_ID, exported_at=TIMESTAMP)
SERVING = columns(DAILY_BILLING, LOAD_ORIGIN)
STAGED = columns(columns(provider_id=TEXT, claim_date=DATE), DAILY_METRICS)
SERVING_BY_DAY = columns(STAGED, LOAD_ORIGIN)
REJECTED_LINE = columns(EXPORT_LINE, reason=TEXT)
LOAD_LOG = columns(
    file_name=TEXT,
    exported_at=TIMESTAMP,
    loaded_lines=COUNT,
    rejected_lines=COUNT,
    skipped_lines=COUNT,
    first_date=DATE,
    last_date=DATE,
    total_billed=GRAND_TOTAL,
)
MART = columns(STAGED, spike_ratio=RATIO)
SERIES_POINT = columns(
    provider_id=TEXT,
    point_no=COUNT,
    series_label=TEXT,
    claim_date=DATE,
    avg_billed_amount=AVERAGE,
)
SPIKE_POINT = columns(provider_id=TEXT, claim_date=DATE, spike_ratio=RATIO)

# Streaming alerts and monitoring.
PRICE_ALERT = columns(
    claim_id=TEXT,
    provider_id=TEXT,
    procedure_code=TEXT,
    billed_amount=REAL,
    max_price=REAL,
)
SERVICE = columns(provider_id=TEXT, patient_id=TEXT, procedure_code=TEXT)
REPEAT_ALERT = columns(columns(claim_id=TEXT), SERVICE, previous_claim_id=TEXT)
STREAM_HOUR = columns(
    hour_start=TIMESTAMP,
    message_count=COUNT,
    malformed_count=COUNT,
    undated_count=COUNT,
    late_count=COUNT,
    future_count=COUNT,
)
