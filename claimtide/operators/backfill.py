"""Backfill the alerts that each past daily run would have raised, in a single pass over the claims."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.times import utc_midnight
from claimtide.operators import gold, silver

_BILLING_PRECEDENCE = silver.PRECEDENCE[: len(silver.BILLING_COLUMNS)]


def alert_history(
    stored_df: DataFrame, landed_df: DataFrame, landing_days: list[date]
) -> DataFrame:
    """Return each provider-day flagged in any run, with its first and last flagged runs and metrics from the first.

    Run 0 covers the raw rows in ``stored_df``. Run n also covers the rows of ``landed_df`` whose ``landed_on`` is
    among the first n of the sorted ``landing_days``.
    """
    run = F.col("run")
    run_dates = F.lit(landing_days).cast("array<date>")
    final_run = len(landing_days)
    columns = ["claim_id", *_BILLING_PRECEDENCE]
    raw_df = stored_df.select(*columns, F.lit(0).cast("long").alias("run")).union(
        landed_df.select(*columns, F.array_position(run_dates, F.col("landed_on")))
    )
    daily_df = gold.build_daily_billing(
        _totals_by_run(raw_df, final_run), "run", series=["provider_id", "run"]
    )
    return (
        gold.cast_claim_date(daily_df.filter("is_billing_spike"))
        .groupBy(*gold.DAY_KEY)
        .agg(
            F.min(run).alias("first_run"),
            F.max(run).alias("last_run"),
            F.count("*").alias("flagged_runs"),
            F.get(run_dates, (F.min(run) - 1).cast("int")).alias("first_flagged_on"),
            F.min_by("avg_billed_amount", run).alias("first_avg_billed"),
            F.min_by("rolling_7day_avg_billed", run).alias("first_baseline"),
            (F.max(run) == final_run).alias("is_standing"),
        )
    )


def _totals_by_run(raw_df: DataFrame, final_run: int) -> DataFrame:
    """Compute daily totals as of each run, adding a claim's latest row on arrival and retracting it once superseded."""
    run, sign = F.col("run"), F.col("sign")
    claim_window = Window.partitionBy("claim_id").orderBy(run)
    validity_intervals_df = (
        raw_df.filter(F.col("claim_id").isNotNull())
        .groupBy("claim_id", run)
        .agg(F.max(F.struct(*_BILLING_PRECEDENCE)).alias("row"))
        .select(
            F.max("row").over(claim_window).alias("row"),
            run,
            F.lead(run).over(claim_window).alias("until"),
        )
        .select("row.*", run, "until")
        .filter(silver.rejection_reason().isNull())
    )
    deltas_df = validity_intervals_df.select(
        *silver.cast_silver_columns(silver.BILLING_COLUMNS),
        F.stack(F.lit(2), run, F.lit(1), F.col("until"), F.lit(-1)).alias(
            "run", "sign"
        ),
    ).filter(run.isNotNull())

    amount = F.col("billed_amount")
    metric_deltas = {
        "claims_count": sign,
        "priced_claims": F.when(amount.isNull(), 0).otherwise(sign),
        "total_billed": F.when(sign > 0, amount).otherwise(-amount),
    }
    day_window = Window.partitionBy(*gold.DAY_KEY).orderBy(run)
    return (
        deltas_df.groupBy(
            "provider_id", utc_midnight("submitted_at").alias("claim_date"), run
        )
        .agg(*[F.sum(delta).alias(name) for name, delta in metric_deltas.items()])
        .withColumns({name: F.sum(name).over(day_window) for name in metric_deltas})
        .withColumn(
            "until", F.coalesce(F.lead(run).over(day_window), F.lit(final_run + 1))
        )
        .filter(F.col("claims_count") > 0)
        .withColumn(
            "total_billed",
            F.when(F.col("priced_claims") > 0, F.col("total_billed")).cast(
                schemas.TOTAL
            ),
        )
        .withColumn("run", F.explode(F.sequence(run, F.col("until") - 1)))
    )
