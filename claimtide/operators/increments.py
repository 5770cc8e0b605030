"""Incremental processing: compute silver upserts from new bronze rows and propagate them to daily billing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide import schemas
from claimtide.functions.times import utc_midnight
from claimtide.operators import gold, silver
from claimtide.operators.changes import drop_noop_changes

# Silver stores the description unchanged, so tie-breaking doesn't need a raw copy of it.
_RAW_FIELDS = [name for name in silver.PRECEDENCE if name != "procedure_desc"]

# These columns only need a raw copy if trimming changed their value.
_TRIMMED_COLUMNS = ("provider_id", "patient_id", "procedure_code")

SILVER_STATE = schemas.columns(
    schemas.SILVER,
    raw=StructType([schemas.CLAIM[name] for name in _RAW_FIELDS]),
    corrected_in=schemas.COUNT,
)
DAILY_STATE = schemas.columns(schemas.DAILY_BILLING, priced_claims=schemas.COUNT)

# Same precedence as for raw rows, except that on equal timestamps the latest correction wins regardless of amount.
STATE_PRECEDENCE = (
    "raw.submitted_at",
    "corrected_in",
    "raw.billed_amount",
    *[f"coalesce(raw.{name}, {name})" for name in _TRIMMED_COLUMNS],
    "procedure_desc",
)

_ADDITIVE_COLUMNS = ("claims_count", "priced_claims", "total_billed")


def build_silver_state(bronze: DataFrame, corrected_in: int = 0) -> DataFrame:
    """Build silver rows with the metadata needed by later merges.

    ``raw`` holds the values used for deduplication precedence, except ids that silver stores unchanged.
    ``corrected_in`` is the bronze version the row was read from after a correction. A claim whose latest row is
    malformed is kept as a tombstone (``is_deleted``), so that an older, late-arriving row cannot restore it.
    """
    untrimmed = {
        name: F.when(F.col(name) != F.trim(name), F.col(name)).alias(name)
        for name in _TRIMMED_COLUMNS
    }
    return silver.deduplicate_claims(bronze).select(
        *silver.cast_silver_columns(),
        F.struct(*[untrimmed.get(name, name) for name in _RAW_FIELDS]).alias("raw"),
        F.lit(corrected_in).cast(schemas.COUNT).alias("corrected_in"),
        silver.rejection_reason().isNotNull().alias("is_deleted"),
    )


def select_rows_to_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming state rows that are new or supersede the existing row. Replaying a row is a no-op."""
    precedence = F.struct(*map(F.expr, STATE_PRECEDENCE))
    existing_precedence = F.col("to_beat")
    joined = incoming.join(
        existing.select("claim_id", precedence.alias("to_beat")), "claim_id", "left"
    )
    return joined.filter(
        existing_precedence.isNull() | (precedence > existing_precedence)
    ).select(incoming.columns)


def compute_daily_deltas(claim_changes: DataFrame) -> DataFrame:
    """Compute the net change per provider-day by subtracting each claim's before image and adding its after image."""

    def signed_image(image_col: str, sign: int) -> Column:
        return F.struct(F.col(image_col).alias("claim"), F.lit(sign).alias("sign"))

    claim, sign = F.col("claim"), F.col("sign")
    images = claim_changes.select(
        F.inline(F.array(signed_image("before", -1), signed_image("after", 1)))
    ).filter(claim.isNotNull())
    return _sum_by_provider_day(
        images.select(
            claim["provider_id"].alias("provider_id"),
            utc_midnight(claim["submitted_at"]).alias("claim_date"),
            sign.alias("claims_count"),
            F.when(claim["billed_amount"].isNull(), 0)
            .otherwise(sign)
            .alias("priced_claims"),
            F.when(sign > 0, claim["billed_amount"])
            .otherwise(-claim["billed_amount"])
            .alias("total_billed"),
        )
    )


def build_daily_state(daily_totals: DataFrame) -> DataFrame:
    """Build daily billing with ``priced_claims``, which is needed to update averages incrementally."""
    return gold.build_daily_billing(daily_totals, "priced_claims")


def apply_daily_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply ``deltas`` and return each provider-day's before and after images, with baselines and flags recomputed.

    ``existing`` must contain all days of the providers in ``deltas``, since a late claim affects later baselines.
    """
    row = F.struct(*DAILY_STATE.names)
    combined = existing.select(
        *gold.DAY_KEY, *_ADDITIVE_COLUMNS, row.alias("before")
    ).unionByName(deltas, allowMissingColumns=True)
    # A provider has at most two rows per day here, so one shuffle by provider serves both the sums and the window.
    totals = _sum_by_provider_day(
        combined.repartition("provider_id"), F.max("before").alias("before")
    ).withColumns(
        {
            "total_billed": F.when(F.col("priced_claims") > 0, F.col("total_billed")),
            "is_active": F.col("claims_count") > 0,
        }
    )
    daily = gold.build_daily_billing(
        totals,
        "priced_claims",
        "before",
        "is_active",
        series=["provider_id", "is_active"],
    )
    return daily.select(
        *gold.DAY_KEY, "before", F.when(F.col("is_active"), row).alias("after")
    )


def select_daily_updates(changes: DataFrame) -> DataFrame:
    """Return the new row for each day changed by :func:`apply_daily_deltas`. Empty days are marked ``is_deleted``."""
    row = F.coalesce("after", "before").alias("row")
    return (
        drop_noop_changes(changes)
        .select(row, F.isnull("after").alias("is_deleted"))
        .select("row.*", "is_deleted")
    )


def _sum_by_provider_day(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = [
        F.sum(name).cast(DAILY_STATE[name].dataType).alias(name)
        for name in _ADDITIVE_COLUMNS
    ]
    return df.groupBy(*gold.DAY_KEY).agg(*sums, *extra_aggs)
