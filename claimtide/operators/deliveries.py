"""Measure claim arrival lag and detect restatements between exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.money import safe_divide
from claimtide.functions.times import parse_time, utc_date
from claimtide.operators.gold import DAY_KEY
from claimtide.operators.joins import lookup_join
from claimtide.operators.serving import get_latest_lines


def compute_arrival_lag(streamed_df: DataFrame) -> DataFrame:
    """Count claims by ``lag_days``, the number of UTC days from submission to first arrival.

    ``cumulative_share`` shows how complete a day's metrics are at each lag, and thus how long its spike flag can
    still change. ``streamed_df`` holds raw rows with ``received_at``; rows without a parseable timestamp are ignored.
    """
    parsed_df = streamed_df.select(
        "claim_id", "received_at", parse_time(F.col("submitted_at")).alias("claim_time")
    )
    arrivals_df = parsed_df.groupBy("claim_id").agg(
        F.min(
            F.when(
                F.col("claim_time").isNotNull(), F.struct("received_at", "claim_time")
            )
        ).alias("first")
    )
    lags_df = (
        arrivals_df.dropna()
        .groupBy(
            F.date_diff(
                utc_date("first.received_at"), utc_date("first.claim_time")
            ).alias("lag_days")
        )
        .agg(F.count("*").alias("claims"))
    )
    # There is one row per lag value, so these unpartitioned windows stay small regardless of claim volume.
    lag_window = Window.orderBy("lag_days")
    total_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lags_df.withColumn(
        "cumulative_share",
        safe_divide(
            F.sum("claims").over(lag_window), F.sum("claims").over(total_window)
        ),
    )


def find_restatements(staged_df: DataFrame) -> DataFrame:
    """Return provider-days that an export has ``added``, ``restated`` or ``withdrawn`` on previously delivered dates.

    Each date in an export is compared with the most recent earlier export containing that date. ``old_flag`` and
    ``new_flag`` reveal withdrawn alerts, which someone may already have acted on.
    """
    export_window = Window.partitionBy("claim_date").orderBy("exported_at")
    coverage_df = (
        staged_df.select("claim_date", "exported_at")
        .distinct()
        .withColumn(
            "follows_another", F.lag("exported_at").over(export_window).isNotNull()
        )
        .withColumn("next_export", F.lead("exported_at").over(export_window))
    )
    versions_df = lookup_join(
        get_latest_lines(staged_df, *DAY_KEY, "exported_at"),
        coverage_df,
        ["claim_date", "exported_at"],
    )

    # Emit each version as the new side of its own export and the old side of the next to avoid a self-join.
    def build_side(exported_at: Column, is_new: bool) -> Column:
        return F.struct(exported_at.alias("export"), F.lit(is_new).alias("is_new"))

    current_export = F.when(F.col("follows_another"), F.col("exported_at"))
    sides = F.array(
        build_side(current_export, is_new=True),
        build_side(F.col("next_export"), is_new=False),
    )
    metrics = F.struct(*schemas.DAILY_METRICS.names)
    is_new = F.col("is_new")
    old = F.col("old")
    new = F.col("new")
    comparison_df = (
        versions_df.select(*DAY_KEY, *schemas.DAILY_METRICS.names, F.inline(sides))
        .dropna(subset=["export"])
        .groupBy(*DAY_KEY, F.col("export").alias("exported_at"))
        .agg(
            F.max(F.when(~is_new, metrics)).alias("old"),
            F.max(F.when(is_new, metrics)).alias("new"),
        )
    )
    return comparison_df.filter(~old.eqNullSafe(new)).select(
        *DAY_KEY,
        "exported_at",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .otherwise("restated")
        .alias("change_type"),
        old["total_billed"].alias("old_total_billed"),
        new["total_billed"].alias("new_total_billed"),
        old["is_billing_spike"].alias("old_flag"),
        new["is_billing_spike"].alias("new_flag"),
    )
