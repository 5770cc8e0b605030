"""Approximate aggregates for monitoring. Each task shuffles a bounded-size sketch per group instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide import schemas

# A theta sketch keeps the 2**14 smallest hashes. It is exact up to that many distinct values, with about 0.8%
# error above that. Unlike a streaming HyperLogLog estimate, it doesn't depend on row order.
_SKETCH_LG_NOM_ENTRIES = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_daily_duplication(bronze_df: DataFrame) -> DataFrame:
    """Count rows and approximate distinct claims per ``submitted_date`` (grain ``day``) and overall (``all``)."""
    daily_sketches_df = bronze_df.groupBy("submitted_date").agg(
        F.count("*").alias("rows"), _build_theta_sketch(F.col("claim_id")).alias("ids")
    )
    row_count = F.col("rows")
    per_day_df = daily_sketches_df.select(
        F.lit("day"), "submitted_date", row_count, F.theta_sketch_estimate("ids")
    )
    overall_df = daily_sketches_df.agg(
        F.lit("all"),
        F.lit(None).cast(schemas.DATE),
        F.coalesce(F.sum(row_count), F.lit(0)),
        F.theta_sketch_estimate(F.theta_union_agg("ids", _SKETCH_LG_NOM_ENTRIES)),
    )
    return per_day_df.union(overall_df).toDF(
        "grain", "submitted_date", "row_count", "approx_claims"
    )


def estimate_patients_per_provider(silver_df: DataFrame) -> DataFrame:
    """Count claims with a non-empty patient id and approximate distinct patients per provider."""
    patient_id = F.nullif(F.col("patient_id"), F.lit(""))
    return silver_df.groupBy("provider_id").agg(
        F.count(patient_id).alias("claims_count"),
        F.theta_sketch_estimate(_build_theta_sketch(patient_id)).alias(
            "approx_patients"
        ),
    )


def estimate_price_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 billed amount per procedure. Each is an observed value, not interpolated."""
    cents = (F.col("billed_amount") * 100).cast("long")
    quantiles = F.percentile_approx(
        cents, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    by_procedure = silver_df.dropna(subset=["procedure_code", "billed_amount"]).groupBy(
        "procedure_code"
    )
    return by_procedure.agg(
        F.count("*").alias("claims_count"),
        *[
            (quantiles[index].cast("decimal(10,0)") / 100)
            .cast(schemas.AMOUNT)
            .alias(name)
            for index, name in enumerate(_QUANTILES)
        ],
    )


def _build_theta_sketch(value: Column) -> Column:
    # Hash the value first, because the sketch ignores empty strings.
    return F.theta_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_LG_NOM_ENTRIES
    )
