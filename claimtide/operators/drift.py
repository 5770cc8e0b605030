"""Detect daily volume anomalies and drift in procedure price distributions, which row-level checks can't catch.

Both detectors pre-aggregate the claims to a few counts per date or month before any shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.money import safe_divide
from claimtide.functions.times import utc_date

# Number of preceding weeks in the same-weekday baseline. It is odd so that the median is the middle value.
VOLUME_LOOKBACK_WEEKS = 3

# Below this baseline, random variation alone would often halve or double the row count.
MIN_BASELINE_ROWS = 20

# Number of equal-width bands in a procedure's price range.
PRICE_BANDS = 10

# The critical value of the two-sample Kolmogorov-Smirnov test at the 0.1% level.
_KS_CRITICAL_COEFFICIENT = 1.95


def detect_volume_anomalies(
    bronze_df: DataFrame,
    tolerance: float = 2,
    min_baseline_rows: int = MIN_BASELINE_ROWS,
) -> DataFrame:
    """Compare each date's row count with ``usual_rows``, the median for the same weekday in the preceding weeks.

    ``status`` is ``low`` or ``high`` if they differ by more than a factor of ``tolerance`` (e.g. after a lost or
    replayed delivery), ``unknown`` without enough history, and ``pass`` otherwise. A date with no rows is included
    if both its baseline and some later date's row count reach ``min_baseline_rows``.
    """
    submitted_date = F.col("submitted_date")
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    counts_df = (
        bronze_df.filter(submitted_date.isNotNull())
        .groupBy(F.unix_date(submitted_date).alias("day"))
        .agg(F.count("*").alias("rows"))
    )
    last_active_day = (
        counts_df.filter(F.col("rows") >= min_baseline_rows).agg(F.max("day")).scalar()
    )

    def count_at_lag(weeks: int) -> Column:
        return F.sum(F.when(F.col("weeks") == weeks, F.col("rows")).otherwise(0))

    # Fan out each count to the dates whose lookback includes it, which also generates the dates with no rows.
    exploded_df = counts_df.withColumn(
        "weeks", F.explode(F.lit(list(range(VOLUME_LOOKBACK_WEEKS + 1))))
    )
    prior_counts = F.array(
        *[count_at_lag(weeks) for weeks in range(1, VOLUME_LOOKBACK_WEEKS + 1)]
    )
    daily_df = exploded_df.groupBy(
        (F.col("day") + 7 * F.col("weeks")).alias("day")
    ).agg(
        count_at_lag(0).alias("row_count"),
        F.sort_array(prior_counts)[VOLUME_LOOKBACK_WEEKS // 2].alias("usual_rows"),
    )
    status = (
        F.when(baseline < min_baseline_rows, "unknown")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("pass")
    )
    report_df = daily_df.filter(
        (row_count > 0)
        | ((baseline >= min_baseline_rows) & (F.col("day") < last_active_day))
    )
    return report_df.select(
        F.date_from_unix_date("day").alias("submitted_date"),
        row_count,
        baseline,
        status.alias("status"),
    )


def detect_price_drift(
    silver_df: DataFrame, catalog_df: DataFrame, min_shift: float = 0.05
) -> DataFrame:
    """Compare each catalog procedure's monthly price distribution with that of its previous billed month.

    ``shift`` is the largest absolute difference between the empirical CDFs at the price band edges. ``has_drifted``
    is true if it exceeds both ``min_shift`` and the Kolmogorov-Smirnov critical value, so neither small samples nor
    negligible shifts in very large samples raise an alert. A price increase across all providers raises every
    baseline, so the spike rule can't detect it.
    """
    min_price = F.col("min_price")
    max_price = F.col("max_price")
    claims_count = F.col("claims_count")
    priced_df = silver_df.dropna(subset=["submitted_at", "billed_amount"]).join(
        catalog_df.select("procedure_code", min_price, max_price), "procedure_code"
    )
    amounts_df = priced_df.withColumn("amount", F.col("billed_amount").cast("double"))
    band_edges = [
        min_price + (max_price - min_price) * band / PRICE_BANDS
        for band in range(PRICE_BANDS + 1)
    ]
    monthly_df = amounts_df.groupBy(
        "procedure_code",
        F.trunc(utc_date("submitted_at"), "month").alias("claim_month"),
    ).agg(
        F.count("*").alias("claims_count"),
        F.array(
            *[F.count_if(F.col("amount") <= edge) / F.count("*") for edge in band_edges]
        ).alias("shares"),
    )

    previous_month = F.lag(F.struct(claims_count, "shares")).over(
        Window.partitionBy("procedure_code").orderBy("claim_month")
    )
    shift = F.array_max(
        F.zip_with(
            "shares",
            "before.shares",
            lambda current, previous: F.abs(current - previous),
        )
    )
    critical_value = _KS_CRITICAL_COEFFICIENT * F.sqrt(
        safe_divide(F.lit(1), claims_count)
        + safe_divide(F.lit(1), F.col("before.claims_count"))
    )
    comparison_df = monthly_df.withColumn("before", previous_month).withColumn(
        "shift", shift
    )
    has_drifted = F.coalesce(
        F.col("shift") > F.greatest(critical_value, F.lit(min_shift)), F.lit(False)
    )
    return comparison_df.select(
        "procedure_code",
        "claim_month",
        claims_count,
        "shift",
        has_drifted.alias("has_drifted"),
    )
