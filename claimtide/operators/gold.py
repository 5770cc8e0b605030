"""Gold layer: the provider dimension and daily billing with spike detection.

Both are built from :func:`aggregate_daily_totals`. It pre-aggregates claims to provider-days before the shuffle,
so the window functions here see at most one row per provider and calendar day, regardless of claim volume.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.money import (
    SPIKE_THRESHOLD,
    safe_divide,
    is_spike,
    mean_amount,
)
from claimtide.functions.times import utc_date, utc_midnight
from claimtide.operators.silver import BILLING_COLUMNS, clean_claims

# Number of preceding active days in a provider's baseline.
LOOKBACK = 7

DAY_KEY = ("provider_id", "claim_date")


def aggregate_daily_totals(
    silver: DataFrame, *extra_keys: Column, **extra_aggs: Column
) -> DataFrame:
    """Aggregate additive metrics per provider and UTC day. Undated claims are grouped under a null date.

    Pass additional grouping keys or aggregates to compute them without a second scan of the claims.
    """
    return silver.groupBy(
        "provider_id", utc_midnight("submitted_at").alias("claim_date"), *extra_keys
    ).agg(
        F.count("*").alias("claims_count"),
        F.count("billed_amount").alias("priced_claims"),
        F.sum("billed_amount").alias("total_billed"),
        F.min("submitted_at").alias("first_claim_at"),
        F.max("submitted_at").alias("most_recent_claim_at"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )


def build_provider_dimension(daily_totals: DataFrame) -> DataFrame:
    """Roll up daily totals into lifetime metrics per provider."""
    return daily_totals.groupBy("provider_id").agg(
        F.sum("claims_count").alias("total_claims"),
        F.sum("total_billed").cast(schemas.TOTAL).alias("total_billed"),
        mean_amount(F.sum("total_billed"), F.sum("priced_claims")).alias(
            "avg_billed_amount"
        ),
        F.min("first_claim_at").alias("first_claim_at"),
        F.max("most_recent_claim_at").alias("most_recent_claim_at"),
    )


def build_daily_billing(
    daily_totals: DataFrame,
    *extra_cols: str,
    lookback: int = LOOKBACK,
    threshold: Decimal = SPIKE_THRESHOLD,
    series: Sequence[str] = ("provider_id",),
) -> DataFrame:
    """Return daily totals with their average, rolling baseline and spike flag, followed by ``extra_cols``.

    The baseline is computed over preceding days in a window partitioned by the ``series`` columns.
    """
    average = F.col("avg_billed_amount")
    baseline = F.col("rolling_7day_avg_billed")
    return (
        daily_totals.withColumn(
            "avg_billed_amount",
            mean_amount(F.col("total_billed"), F.col("priced_claims")),
        )
        .withColumn("rolling_7day_avg_billed", trailing_mean(average, lookback, series))
        .withColumn("is_billing_spike", is_spike(average, baseline, threshold))
        .select(*schemas.DAILY_BILLING.names, *extra_cols)
    )


def build_daily_billing_from_bronze(bronze: DataFrame) -> DataFrame:
    """Build daily billing directly from bronze, reading only the four required columns."""
    return build_daily_billing(
        aggregate_daily_totals(clean_claims(bronze, BILLING_COLUMNS))
    )


def trailing_mean(
    value: Column, lookback: int = LOOKBACK, series: Sequence[str] = ("provider_id",)
) -> Column:
    """Return the unweighted mean over a provider's preceding ``lookback`` active days, excluding the current day."""
    return F.avg(value).over(
        Window.partitionBy(*series).orderBy("claim_date").rowsBetween(-lookback, -1)
    )


def cast_claim_date(daily: DataFrame) -> DataFrame:
    """Convert ``claim_date`` from a UTC midnight timestamp to a date."""
    return daily.withColumn("claim_date", utc_date("claim_date"))


def join_provider_dimension(daily: DataFrame, providers: DataFrame) -> DataFrame:
    """Enrich each provider-day with the provider's lifetime metrics and the day's share of the lifetime total.

    The dimension grows with the data, so there is no broadcast hint: Spark broadcasts it if its measured
    size allows.
    """
    lifetime_metrics = providers.select(
        "provider_id",
        F.col("total_claims").alias("provider_total_claims"),
        F.col("total_billed").alias("provider_total_billed"),
        F.col("avg_billed_amount").alias("provider_avg_billed"),
    )
    joined = (
        cast_claim_date(daily)
        .drop("rolling_7day_avg_billed")
        .join(lifetime_metrics, "provider_id", "left")
    )
    return joined.withColumn(
        "share_of_billed",
        safe_divide(F.col("total_billed"), F.col("provider_total_billed")),
    )
