"""Variants of the spike detection rule, each addressing one of its limitations.

All operate at provider-day grain, so the work per provider is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from claimtide import schemas
from claimtide.functions.money import is_spike
from claimtide.operators.gold import (
    DAY_KEY,
    LOOKBACK,
    cast_claim_date,
    aggregate_daily_totals,
    trailing_mean,
)


def aggregate_priced_daily_totals(
    silver_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Aggregate daily totals, including the billed and expected amounts for procedures in the catalog.

    A procedure's expected price is the midpoint of its price range.
    """
    min_price, max_price = (
        F.col(name).try_cast("decimal(30,12)") for name in ("min_price", "max_price")
    )
    prices_df = catalog_df.select(
        "procedure_code",
        ((min_price + max_price) / 2).try_cast(schemas.TOTAL).alias("usual_price"),
    )
    amount = F.col("billed_amount")
    usual_price = F.col("usual_price")
    return aggregate_daily_totals(
        silver_df.join(
            prices_df.withColumn("in_catalog", F.lit(True)), "procedure_code", "left"
        ),
        catalog_billed=F.sum(F.when(F.col("in_catalog"), amount)),
        expected_billed=F.sum(F.when(amount.isNotNull(), usual_price)).try_cast(
            schemas.TOTAL
        ),
    )


def procedure_mix_spikes(priced_totals_df: DataFrame) -> DataFrame:
    """Flag spikes in the daily price index (billed amount / expected amount).

    A legitimately expensive procedure increases both amounts, so it doesn't cause a false positive.
    """
    daily_df = cast_claim_date(
        priced_totals_df.dropna(subset=["claim_date", "catalog_billed"])
    ).select(*DAY_KEY, F.col("catalog_billed").alias("total_billed"), "expected_billed")
    expected = F.col("expected_billed")
    price_index = F.col("price_index")
    ratio = F.try_divide("total_billed", expected).try_cast("decimal(18,6)")
    return (
        daily_df.withColumn("price_index", F.when(expected > 0, ratio))
        .withColumn("baseline_index", trailing_mean(price_index))
        .withColumn("is_mix_spike", is_spike(price_index, F.col("baseline_index")))
    )


def find_spike_streaks(daily_df: DataFrame, min_days: int = 2) -> DataFrame:
    """Return streaks of at least ``min_days`` consecutive calendar days on which a provider was flagged."""
    spikes_df = cast_claim_date(daily_df.filter("is_billing_spike"))
    # Gaps and islands: date minus row number is constant within a streak, so it serves as the streak id.
    streak_id = F.unix_date("claim_date") - F.row_number().over(
        Window.partitionBy("provider_id").orderBy("claim_date")
    )
    by_streak = spikes_df.withColumn("run", streak_id).groupBy("provider_id", "run")
    return (
        by_streak.agg(
            F.min("claim_date").alias("start_date"),
            F.max("claim_date").alias("end_date"),
            F.count("*").alias("run_days"),
            F.sum("claims_count").alias("claims_count"),
            F.sum("total_billed").cast(schemas.TOTAL).alias("total_billed"),
        )
        .filter(F.col("run_days") >= min_days)
        .drop("run")
    )


def detect_calendar_window_spikes(
    daily_df: DataFrame, lookback_days: int = LOOKBACK
) -> DataFrame:
    """Flag spikes against a trailing window of calendar days, so that gaps in billing can't leave a stale baseline."""
    average = F.col("avg_billed_amount")
    trailing_window = (
        Window.partitionBy("provider_id")
        .orderBy(F.unix_date("claim_date"))
        .rangeBetween(-lookback_days, -1)
    )
    dated_df = cast_claim_date(daily_df.filter(F.col("claim_date").isNotNull()))
    return dated_df.select(
        *DAY_KEY,
        average,
        "is_billing_spike",
        F.count(average).over(trailing_window).alias("window_days"),
        F.avg(average).over(trailing_window).alias("calendar_baseline"),
    ).withColumn("is_calendar_spike", is_spike(average, F.col("calendar_baseline")))


def detect_spikes_with_clean_baseline(
    daily_df: DataFrame, lookback: int = LOOKBACK
) -> DataFrame:
    """Flag spikes against the most recent non-spike days, so that sustained overbilling can't inflate the baseline.

    Each flag depends on the previous flags, which a window frame can't express. A fold over each provider's
    history finds the spikes, and a window function then computes the baselines.
    """
    average = F.col("avg_billed_amount")
    valid_df = cast_claim_date(
        daily_df.dropna(subset=["claim_date", "avg_billed_amount"])
    )
    history_df = valid_df.groupBy("provider_id").agg(
        F.sort_array(F.collect_list(F.struct("claim_date", average))).alias("days")
    )
    classified_df = (
        history_df.withColumn("spike_dates", _find_spike_dates(F.col("days"), lookback))
        .select("provider_id", "spike_dates", F.inline("days"))
        .withColumn(
            "is_clean_spike", F.array_contains("spike_dates", F.col("claim_date"))
        )
    )
    non_spike_average = F.when(~F.col("is_clean_spike"), average)
    provider_window = Window.partitionBy("provider_id")
    preceding_window = provider_window.orderBy("claim_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    baseline = F.avg(non_spike_average).over(
        provider_window.orderBy("ordinary_days").rangeBetween(-lookback, -1)
    )
    counted_df = classified_df.withColumn(
        "ordinary_days", F.count(non_spike_average).over(preceding_window)
    )
    return counted_df.select(
        *DAY_KEY, average, baseline.alias("clean_baseline"), "is_clean_spike"
    )


def _find_spike_dates(sorted_days: Column, lookback: int) -> Column:
    """Return the spike dates from an array of daily records sorted by date."""

    def update_state(state: Column, day: Column) -> Column:
        recent_averages = state["recent"]
        average = day["avg_billed_amount"]
        total = F.aggregate(
            recent_averages,
            F.lit(0).cast("decimal(18,6)"),
            lambda acc, x: (acc + x).cast("decimal(18,6)"),
        )
        baseline = F.try_divide(total, F.size(recent_averages)).cast(schemas.BASELINE)
        spike_state = state.withField(
            "spikes", F.array_append(state["spikes"], day["claim_date"])
        )
        non_spike_state = state.withField(
            "recent", F.slice(F.array_prepend(recent_averages, average), 1, lookback)
        )
        return F.when(is_spike(average, baseline), spike_state).otherwise(
            non_spike_state
        )

    initial_state = F.struct(
        F.array().cast(ArrayType(schemas.AVERAGE)).alias("recent"),
        F.array().cast(ArrayType(schemas.DATE)).alias("spikes"),
    )
    return F.aggregate(sorted_days, initial_state, update_state)["spikes"]
