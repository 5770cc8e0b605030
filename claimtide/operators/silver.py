"""Silver layer transforms: one clean, typed row per claim.

Deduplication runs before validation. If a claim's latest raw row is invalid, the claim is dropped with no
fallback to an older row. This is how a sender voids a claim.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.times import parse_time
from claimtide.operators.joins import HOT_ROWS, salted_join, compute_salt_counts
from claimtide.runtime.scratch import materialize

# Deduplication sort key: the highest row is kept and nulls sort lowest. The timestamp is compared as a
# string. The other columns are tie-breakers that make the result independent of input order.
PRECEDENCE = (
    "submitted_at",
    "billed_amount",
    "provider_id",
    "patient_id",
    "procedure_code",
    "procedure_desc",
)

BILLING_COLUMNS = ("provider_id", "billed_amount", "submitted_at")
PRICING_COLUMNS = (
    "claim_id",
    "provider_id",
    "procedure_code",
    "billed_amount",
    "submitted_at",
)

# Sample fraction and key limit for hot key detection. Keys past the limit hold too small a share of rows to cause skew.
_SAMPLE_FRACTION = 0.001
_HOT_CLAIMS = 1000


def clean_claims(
    bronze_df: DataFrame, columns: Sequence[str] = tuple(schemas.SILVER.names)
) -> DataFrame:
    """Deduplicate, validate and cast bronze claims, returning the requested silver ``columns``.

    Tie-breakers after the last required column, notably the free-text description, are pruned from the scan
    and the shuffle. This is safe because rows still tied at that point are equal in every requested column.
    """
    required_indexes = [
        PRECEDENCE.index(name)
        for name in (*BILLING_COLUMNS, *columns)
        if name in PRECEDENCE
    ]
    latest_df = deduplicate_claims(bronze_df, PRECEDENCE[: max(required_indexes) + 1])
    return latest_df.filter(rejection_reason().isNull()).select(
        cast_silver_columns(columns)
    )


def deduplicate_claims(
    bronze_df: DataFrame, precedence: Sequence[str] = PRECEDENCE
) -> DataFrame:
    """Return the latest raw row per claim, valid or not, with the claim's row count in ``bronze_rows``.

    Uses an aggregation so that heavily redelivered claims are reduced map-side, before the shuffle.
    """
    return (
        bronze_df.filter(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(
            F.max(F.struct(*precedence)).alias("newest"),
            F.count("*").alias("bronze_rows"),
        )
        .select("claim_id", "newest.*", "bronze_rows")
    )


def repartition_by_claim(bronze_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition raw rows by ``claim_id`` so that :func:`deduplicate_claims` needs no further shuffle.

    Hot keys are deduplicated first to avoid skew. They are detected by sampling, which doesn't affect the final result.
    """
    claims_df = bronze_df.filter(F.col("claim_id").isNotNull()).select(
        "claim_id", *PRECEDENCE
    )
    sample_counts_df = (
        claims_df.select("claim_id")
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("claim_id")
        .count()
    )
    if (
        hot_claims := sample_counts_df.filter(
            F.col("count") > HOT_ROWS * _SAMPLE_FRACTION
        )
        .orderBy(F.desc("count"))
        .head(_HOT_CLAIMS)
    ):
        is_hot = F.col("claim_id").isin([claim.claim_id for claim in hot_claims])
        claims_df = claims_df.filter(~is_hot).union(
            deduplicate_claims(claims_df.filter(is_hot)).select(claims_df.columns)
        )
    return claims_df.repartition(num_partitions, "claim_id")


def rejection_reason() -> Column:
    """Return a raw row's rejection reason, or null if it is valid. The amount is validated before rounding."""
    is_billable = F.coalesce(F.col("billed_amount") > 0, F.lit(False))
    return F.when(F.col("provider_id").isNull(), "null_provider_id").when(
        ~is_billable, "bad_amount"
    )


def cast_silver_columns(
    columns: Sequence[str] = tuple(schemas.SILVER.names),
) -> list[Column]:
    """Trim and cast raw columns to the silver schema. Out-of-range amounts and unparseable timestamps become null."""
    conversions = {
        "provider_id": F.trim("provider_id"),
        "patient_id": F.trim("patient_id"),
        "procedure_code": F.trim("procedure_code"),
        "billed_amount": F.col("billed_amount").try_cast(schemas.AMOUNT),
        "submitted_at": parse_time(F.col("submitted_at")),
    }
    return [conversions.get(name, F.col(name)).alias(name) for name in columns]


def find_rejected_rows(
    bronze_with_lineage_df: DataFrame, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Return every raw row excluded from silver, with its rejection ``reason``.

    The reason is ``null_claim_id``, ``repeat`` (a duplicate of the latest row), ``superseded`` (any other row dropped by
    deduplication), or, for the latest row itself, ``null_provider_id`` or ``bad_amount``. The input must include
    ``data_file`` and ``row_index``, which break ties between identical rows deterministically across scans.
    """
    raw_columns = schemas.CLAIM.names
    raw_df = bronze_with_lineage_df.select(
        *raw_columns,
        F.struct(F.xxhash64("data_file").alias("file"), "row_index").alias("place"),
    )
    duplicated_or_invalid_df = materialize(
        deduplicate_claims(raw_df, [*PRECEDENCE, "place"])
        .filter((F.col("bronze_rows") > 1) | rejection_reason().isNotNull())
        .select(
            "claim_id",
            "bronze_rows",
            F.struct(*PRECEDENCE).alias("chosen"),
            F.col("place").alias("chosen_place"),
        )
    )
    salts = compute_salt_counts(
        duplicated_or_invalid_df.select("claim_id", "bronze_rows"), hot_rows
    )
    joined_df = salted_join(
        raw_df,
        duplicated_or_invalid_df,
        "claim_id",
        salts=salts,
        position=F.col("place.row_index"),
    )

    reason = (
        F.when(F.col("place") == F.col("chosen_place"), rejection_reason())
        .when(F.struct(*PRECEDENCE) == F.col("chosen"), "repeat")
        .otherwise("superseded")
    )
    rejected_df = joined_df.select(*raw_columns, reason.alias("reason")).dropna(
        subset=["reason"]
    )
    null_id_df = raw_df.filter(F.col("claim_id").isNull()).select(
        *raw_columns, F.lit("null_claim_id").alias("reason")
    )
    return rejected_df.unionByName(null_id_df)
