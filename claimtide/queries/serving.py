"""Queries for exports, serving loads, the fraud mart, the dashboard, and the daily job that feeds them from gold."""

from pyspark.sql import DataFrame, SparkSession

from claimtide import schemas
from claimtide.operators.deliveries import find_restatements
from claimtide.operators.gold import build_daily_billing_from_bronze
from claimtide.operators.serving import (
    classify_lines,
    select_flagged_spikes,
    build_fraud_mart,
    select_loaded_rows,
    build_provider_series,
    stage_serving_rows,
)
from claimtide.plans import daily, gates, serving
from claimtide.runtime.scratch import materialize
from claimtide.sources.datasets import Dataset
from claimtide.sources.lake import Lake


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily billing to gzip CSV files and read it back."""
    export = Lake.fresh(spark).export
    export.overwrite(build_daily_billing_from_bronze(Dataset(spark, data_dir).claims))
    return export.read()


def serving_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every export file to the serving table and return its rows with their source file and line number."""
    return (
        _build_serving_lake(spark, data_dir)
        .serving.read()
        .select(schemas.SERVING.names)
    )


def serving_upsert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the serving table and return the latest version of each provider-day."""
    lake = Lake.fresh(spark)
    serving.upsert_files(
        lake, Dataset(spark, data_dir).export_files(lake.path("inbox"))
    )
    return lake.serving_upserted.read().select(*schemas.STAGED.names, "exported_at")


def serving_replace_days_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each export by overwriting the dates it covers, and return the serving table."""
    lake = Lake.fresh(spark)
    serving.replace_days(
        lake, Dataset(spark, data_dir).export_files(lake.path("inbox"))
    )
    return lake.serving_by_day.read().select(*schemas.STAGED.names, "exported_at")


def export_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider-days that each export added, restated or withdrew on previously delivered dates."""
    return find_restatements(materialize(_load_staged_rows(spark, data_dir)))


def fraud_signal_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the fraud mart table: the loaded provider-days with their spike ratio."""
    lake = _build_serving_lake(spark, data_dir)
    serving.build_mart(lake)
    return lake.mart.read()


def serving_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports, rebuild the fraud mart and return the results of its data quality checks."""
    lake = _build_serving_lake(spark, data_dir)
    serving.build_mart(lake)
    return gates.check_mart(lake)


def dashboard_provider_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first chart's data: each provider's daily average billed amount as a labelled, numbered series."""
    return build_provider_series(build_fraud_mart(_load_staged_rows(spark, data_dir)))


def dashboard_flagged_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second chart's data: flagged provider-days and their spike ratios, ordered by date."""
    # A sort reads its input twice (once for sampling), so materialize first to avoid parsing the lines twice.
    return select_flagged_spikes(
        materialize(
            build_fraud_mart(_load_staged_rows(spark, data_dir)).filter(
                "is_billing_spike"
            )
        )
    )


def daily_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, quarantining undated claims, and return the resulting fraud mart."""
    lake = Lake.fresh(spark)
    daily.require_success(daily.run_daily(lake, Dataset(spark, data_dir).claims))
    return lake.mart.read()


def daily_run_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job in strict mode (no quarantine) and report which stages succeed, fail or are skipped."""
    results = daily.run_daily(
        Lake.fresh(spark), Dataset(spark, data_dir).claims, strict=True
    )
    return daily.build_stage_report(spark, results)


def _build_serving_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.fresh(spark)
    serving.append_files(
        lake, Dataset(spark, data_dir).export_files(lake.path("inbox")), force=True
    )
    return lake


def _load_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_serving_rows(
        select_loaded_rows(classify_lines(Dataset(spark, data_dir).export_lines))
    )
