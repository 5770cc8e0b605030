"""Reports that help investigators follow up on billing spikes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.money import SPIKE_THRESHOLD, spike_ratio
from claimtide.functions.times import utc_date
from claimtide.operators.gold import DAY_KEY, cast_claim_date


def build_provider_worklist(daily: DataFrame) -> DataFrame:
    """Summarize providers with spikes: spike count, date range, amount billed and maximum spike ratio."""
    is_spike = F.col("is_billing_spike")

    def when_spike(value: Column) -> Column:
        return F.when(is_spike, value)

    ratio = spike_ratio(F.col("avg_billed_amount"), F.col("rolling_7day_avg_billed"))
    by_provider = cast_claim_date(daily).groupBy("provider_id")
    return by_provider.agg(
        F.count("claim_date").alias("active_days"),
        F.count_if(is_spike).alias("spike_days"),
        F.min(when_spike(F.col("claim_date"))).alias("first_spike_date"),
        F.max(when_spike(F.col("claim_date"))).alias("last_spike_date"),
        F.sum(when_spike(F.col("total_billed")))
        .cast(schemas.TOTAL)
        .alias("spike_billed"),
        F.max(when_spike(ratio)).alias("max_spike_ratio"),
    ).filter(F.col("spike_days") > 0)


def build_scorecard(providers: DataFrame, **findings: DataFrame) -> DataFrame:
    """Add each provider's row count in each of ``findings``, and its number of finding types as ``signals``.

    Legitimate providers can trigger any single signal, but rarely several at once.
    """
    tagged_findings = [
        df.select("provider_id", F.lit(name).alias("kind"))
        for name, df in findings.items()
    ]
    counts = (
        reduce(DataFrame.union, tagged_findings)
        .groupBy("provider_id")
        .agg(*[F.count_if(F.col("kind") == name).alias(name) for name in findings])
    )
    signal_count = sum((F.col(name) > 0).cast("int") for name in findings)
    return (
        providers.join(counts, "provider_id", "left")
        .fillna(0, list(findings))
        .withColumn("signals", signal_count)
    )


def get_spike_day_claims(silver: DataFrame, daily: DataFrame) -> DataFrame:
    """Return all claims on flagged provider-days, with ``claim_date`` added."""
    spikes = cast_claim_date(daily.filter("is_billing_spike"))
    claims = silver.withColumn("claim_date", utc_date("submitted_at"))
    return claims.join(spikes, list(DAY_KEY), "left_semi").select(claims.columns)


def explain_false_positives(
    silver: DataFrame, daily: DataFrame, ground_truth: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the highest-billed claim on each flagged day of a legitimate provider.

    ``within_price`` indicates whether that claim is within its procedure's maximum price, and ``sole_cause``
    whether the day would be unflagged without it. When both are true, the flag reflects a known limitation of
    the spike rule: one legitimately expensive procedure on an otherwise normal day.
    """
    false_positives = cast_claim_date(daily.filter("is_billing_spike")).join(
        ground_truth, "provider_id", "left_anti"
    )
    amount = F.col("billed_amount")
    claims = silver.withColumn("claim_date", utc_date("submitted_at")).join(
        false_positives, list(DAY_KEY)
    )
    sort_key = F.struct(
        (-amount).alias("order"), "claim_id", "procedure_code", "procedure_desc", amount
    )
    # Grouping by a struct avoids reusing the join's partitioning, which lets AQE split a skewed provider-day.
    group_key = F.struct(
        *DAY_KEY, "claims_count", "total_billed", "rolling_7day_avg_billed"
    ).alias("day")
    top_claims = claims.groupBy(group_key).agg(
        F.min(F.when(amount.isNotNull(), sort_key)).alias("top"),
        (F.count(amount) - 1).alias("others"),
    )
    # Comparing totals instead of means avoids division, so it is exact; the narrow cast prevents precision loss.
    max_total = (
        F.col("rolling_7day_avg_billed")
        * F.lit(SPIKE_THRESHOLD)
        * F.col("others").cast("decimal(14,0)")
    )
    prices = catalog.select("procedure_code", "max_price")
    with_prices = top_claims.select("day.*", "top.*", "others").join(
        prices, "procedure_code", "left"
    )
    return with_prices.select(
        *DAY_KEY,
        "claims_count",
        "claim_id",
        "procedure_code",
        "procedure_desc",
        amount,
        (amount <= F.col("max_price")).alias("within_price"),
        (F.col("total_billed") - amount <= max_total).alias("sole_cause"),
    )
