"""Queries for the silver and gold layers, built by full refresh or incremental merge."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.times import utc_date
from claimtide.operators import gold, reconciliation
from claimtide.operators.backfill import alert_history
from claimtide.operators.bronze import rows_from_lines, with_submitted_date
from claimtide.operators.changes import build_change_report
from claimtide.operators.silver import BILLING_COLUMNS, clean_claims
from claimtide.plans import gates, incremental, lakehouse
from claimtide.sources.datasets import Dataset
from claimtide.sources.lake import Lake

SECOND_INCREMENT_FROM = datetime(2026, 4, 9, tzinfo=UTC)


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, typed row per claim, and register the result as a view for downstream models."""
    return lakehouse.create_silver_view(Dataset(spark, data_dir).claims)


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: every raw row excluded from silver, with its rejection reason."""
    lake = Lake.fresh(spark)
    lakehouse.quarantine_rejected(lake, Dataset(spark, data_dir).traced_claims)
    return lake.rejected_claims.read()


def dim_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the provider dimension: lifetime claim and billing totals, and first and latest claim."""
    table = Lake.fresh(spark).providers
    table.overwrite(gold.build_provider_dimension(_load_daily_totals(spark, data_dir)))
    return table.read()


def provider_daily_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily billing table: metrics, trailing baseline and spike flag per provider-day."""
    table = Lake.fresh(spark).daily
    table.overwrite(gold.build_daily_billing(_load_daily_totals(spark, data_dir)))
    return table.read()


def daily_billing_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each provider-day to the provider's lifetime metrics."""
    # The join would infer this filter on one side only, and Spark only reuses an aggregation across identical plans.
    totals = _load_daily_totals(spark, data_dir).filter(
        F.col("provider_id").isNotNull()
    )
    return gold.join_provider_dimension(
        gold.build_daily_billing(totals), gold.build_provider_dimension(totals)
    )


def lakehouse_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold tables and return the results of their data quality checks."""
    lake = Lake.fresh(spark)
    lakehouse.build_gold(lake, Dataset(spark, data_dir).claims)
    return gates.check_gold(lake)


def landing_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files to the existing claims, run a full refresh, and return daily billing."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    lake.bronze.overwrite(with_submitted_date(data.claims))
    lakehouse.ingest_and_build(lake, data.landing_dump(lake.path("landing")))
    return lake.daily.read()


def tier_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row, claim and provider counts and billed amounts across bronze, silver and both gold tables."""
    bronze = Dataset(spark, data_dir).claims
    silver = clean_claims(bronze, ["claim_id", *BILLING_COLUMNS])
    totals = gold.aggregate_daily_totals(silver)
    return reconciliation.reconcile_tiers(
        bronze,
        silver,
        gold.build_provider_dimension(totals),
        gold.build_daily_billing(totals),
    )


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, second_from: datetime = SECOND_INCREMENT_FROM
) -> DataFrame:
    """Merge the landing lines into silver in two increments and return the inserted, updated and deleted claims."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    incremental.initialize_silver(lake, data.claims)
    is_first_increment = F.col("landed_at") < F.lit(second_from)
    for increment_filter in (is_first_increment, ~is_first_increment):
        incremental.merge_into_silver(
            lake, rows_from_lines(data.landing_lines.filter(increment_filter))
        )
    return build_change_report(
        lake.merged_silver.changes(after=0), schemas.SILVER.names
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily billing from the landing lines and return the inserted, updated and deleted provider-days."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    incremental.initialize_silver(lake, data.claims)
    incremental.initialize_daily(lake)
    incremental.merge_into_silver(lake, rows_from_lines(data.landing_lines))
    incremental.refresh_daily(lake)
    return build_change_report(
        lake.merged_daily.changes(after=0), schemas.DAILY_BILLING.names
    )


def spike_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the alerts that a daily run after each landing day would have raised and cleared."""
    data = Dataset(spark, data_dir)
    table = Lake.fresh(spark).alert_history
    lines = data.landing_lines.withColumn("landed_on", utc_date("landed_at"))
    days = sorted(day for (day,) in lines.select("landed_on").distinct().collect())
    table.overwrite(
        alert_history(data.claims, rows_from_lines(lines, "landed_on"), days)
    )
    return table.read()


def _load_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.aggregate_daily_totals(
        clean_claims(Dataset(spark, data_dir).claims, BILLING_COLUMNS)
    )
