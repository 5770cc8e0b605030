"""Queries that run jobs on catalog tables and persistent views, and report the state visible to downstream jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.operators.bronze import with_submitted_date
from claimtide.plans import catalog_reports, daily, ingest, lakehouse, serving
from claimtide.runtime.scratch import new_workspace_path
from claimtide.sources.datasets import Dataset
from claimtide.sources.lake import Lake
from claimtide.sources.line_files import restore_files
from claimtide.streaming.batches import UNTIL_DRAINED
from claimtide.streaming.claims import start_bronze_ingest

LATER_EXPORTS_FROM = datetime(2026, 1, 1, tzinfo=UTC)


def catalog_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog tables and views after each of two daily runs, with batch and stream ingestion in between."""
    data = Dataset(spark, data_dir)
    with Lake.fresh_in_catalog(spark) as lake:

        def run_and_report(run_no: int) -> DataFrame:
            daily.require_success(
                daily.run_daily(lake, lake.bronze.read(), keep_loaded=True)
            )
            return _copy_to_session(
                spark,
                catalog_reports.build_inventory_report(lake).select(
                    F.lit(run_no).alias("run_no"), "*"
                ),
            )

        stream = start_bronze_ingest(
            data.message_stream, lake.streamed, lake.checkpoint("bronze"), UNTIL_DRAINED
        )
        lake.bronze.overwrite(with_submitted_date(data.claims))
        stream.awaitTermination()
        first_report = run_and_report(1)
        ingest.ingest_files(data.landing_dump(lake.path("landing")), lake.bronze)
        lake.bronze.append(lake.streamed.read())
        return first_report.union(run_and_report(2))


def staging_view_backlog(
    spark: SparkSession, data_dir: str, later_from: datetime = LATER_EXPORTS_FROM
) -> DataFrame:
    """Compare staging views with their downstream tables per provider, after loading new rows without a rebuild."""
    data = Dataset(spark, data_dir)
    is_later = F.col("exported_at") >= F.lit(later_from)
    with Lake.fresh_in_catalog(spark) as lake:

        def load_exports(lines: DataFrame, input_dir: str) -> None:
            serving.append_files(
                lake,
                restore_files(lines, lake.path(input_dir), "exported_at"),
                force=True,
            )

        lake.bronze.overwrite(with_submitted_date(data.claims))
        load_exports(data.export_lines.filter(~is_later), "earlier")
        lakehouse.build_gold(lake, lake.bronze.read())
        serving.build_mart(lake)
        ingest.ingest_files(data.landing_dump(lake.path("landing")), lake.bronze)
        load_exports(data.export_lines.filter(is_later), "later")
        return _copy_to_session(spark, catalog_reports.build_backlog_report(lake))


def _copy_to_session(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Copy a report from another session via Parquet, so it remains readable after the database is dropped."""
    path = new_workspace_path(spark)
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)
