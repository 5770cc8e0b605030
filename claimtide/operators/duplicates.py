"""Detect duplicate claims: redelivered, resubmitted with changes, or billed again under a new id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.money import safe_divide
from claimtide.functions.times import MICROS_PER_HOUR, MICROS_PER_SECOND
from claimtide.operators.ordering import SLICE_ROWS, with_previous_row
from claimtide.operators.silver import PRECEDENCE, rejection_reason

_SERVICE_KEY = ["provider_id", "patient_id", "procedure_code"]


def find_top_duplicates(bronze_df: DataFrame, top: int = 10) -> DataFrame:
    """Rank the ``top`` most duplicated claim ids, with the total number of duplicated ids on each row."""
    duplicates_df = (
        bronze_df.groupBy("claim_id")
        .agg(F.count("*").alias("occurrence_count"))
        .filter("occurrence_count > 1")
    )
    sort_order = [F.desc("occurrence_count"), F.asc_nulls_first("claim_id")]
    top_df = duplicates_df.orderBy(*sort_order).limit(top)
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"),
        "claim_id",
        "occurrence_count",
        duplicates_df.agg(F.count("*")).scalar().alias("duplicated_ids"),
    )


def build_duplicate_report(bronze_df: DataFrame) -> DataFrame:
    """Return every duplicated claim id. ``distinct_rows`` is 1 for a redelivery and greater for a resubmission."""
    return _count_rows_per_claim(bronze_df).filter("occurrence_count > 1")


def compute_duplication_factor(bronze_df: DataFrame) -> DataFrame:
    """Return a one-row summary of bronze: total rows, distinct rows, distinct claims and rows per claim."""
    occurrence_count = F.col("occurrence_count")
    totals_df = _count_rows_per_claim(bronze_df).agg(
        F.sum(occurrence_count).alias("total_rows"),
        F.sum(F.when(F.col("claim_id").isNull(), occurrence_count)).alias(
            "null_id_rows"
        ),
        F.count("claim_id").alias("distinct_claims"),
        F.sum("distinct_rows").alias("distinct_rows"),
    )
    return totals_df.fillna(0).withColumn(
        "duplication_factor", safe_divide(F.col("total_rows"), F.col("distinct_claims"))
    )


def detect_repeat_billing(
    silver_df: DataFrame, within_hours: int = 24, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return claims that follow another for the same provider, patient and procedure within ``within_hours``.

    Each claim is compared only with the immediately preceding one. A placeholder patient id can cause
    severe skew, so large groups are split into slices.
    """
    services_df = silver_df.select(
        "claim_id",
        *_SERVICE_KEY,
        "billed_amount",
        F.unix_micros("submitted_at").alias("micros"),
    )
    for name in _SERVICE_KEY:
        services_df = services_df.filter(F.col(name) != "")
    gap_micros = F.col("micros") - F.col("previous.micros")
    lagged_df = with_previous_row(
        services_df, _SERVICE_KEY, ["micros", "claim_id"], slice_rows
    )
    return lagged_df.filter(gap_micros <= within_hours * MICROS_PER_HOUR).select(
        "claim_id",
        F.col("previous.claim_id").alias("previous_claim_id"),
        *_SERVICE_KEY,
        "billed_amount",
        F.floor(gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
    )


def compute_resubmission_uplift(bronze_df: DataFrame) -> DataFrame:
    """Count each provider's claims and how many were ``raised``, ``lowered`` or ``voided`` from first to latest row.

    Silver keeps only the latest row, which hides providers that bill a low amount and raise it later.
    ``net_uplift`` sums the differences, excluding voided claims. A claim is attributed to the provider on its first
    valid row whose amount fits ``schemas.AMOUNT``.
    """
    row = F.struct(*PRECEDENCE[:3])
    is_valid = (
        rejection_reason().isNull()
        & F.col("billed_amount").try_cast(schemas.AMOUNT).isNotNull()
    )
    claims_df = (
        bronze_df.filter(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.min(F.when(is_valid, row)).alias("first"), F.max(row).alias("newest"))
        .dropna(subset=["first"])
        .select("first", "newest.*")
    )
    is_voided = rejection_reason().isNotNull()
    latest_amount, first_amount = (
        F.col(name).try_cast(schemas.AMOUNT)
        for name in ("billed_amount", "first.billed_amount")
    )
    uplift = F.when(~is_voided, latest_amount - first_amount)
    return claims_df.groupBy(F.trim("first.provider_id").alias("provider_id")).agg(
        F.count("*").alias("claims"),
        F.count_if(uplift > 0).alias("raised"),
        F.count_if(uplift < 0).alias("lowered"),
        F.count_if(is_voided).alias("voided"),
        F.coalesce(F.sum(uplift), F.lit(0)).cast(schemas.TOTAL).alias("net_uplift"),
    )


def _count_rows_per_claim(bronze_df: DataFrame) -> DataFrame:
    versions_df = bronze_df.groupBy(schemas.CLAIM.names).agg(
        F.count("*").alias("copies")
    )
    return versions_df.groupBy("claim_id").agg(
        F.sum("copies").alias("occurrence_count"), F.count("*").alias("distinct_rows")
    )
