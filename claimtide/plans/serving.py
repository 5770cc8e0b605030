"""Serving layer jobs: export gold, load exports in one of three modes, and build the mart and dashboard tables."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.operators import serving
from claimtide.operators.gold import DAY_KEY
from claimtide.plans.views import STAGING_VIEW, create_persistent_views
from claimtide.runtime.scratch import materialized
from claimtide.sources.lake import Lake
from claimtide.sources.line_files import numbered, read_lines
from claimtide.sources.tables import replace_tables

log = logging.getLogger(__name__)

LoadMode = Literal["append", "upsert", "replace-days"]


def export_gold(lake: Lake) -> None:
    """Export the stored daily billing table as gzip CSV files, overwriting the previous export."""
    count = lake.export.overwrite(lake.daily.read())
    log.info("Exported %d provider-days to %s", count, lake.export.path)


def load_own_export(lake: Lake, load_id: str, keep_loaded: bool = False) -> None:
    """Load the lake's export, always a full snapshot. Overwrite the serving table, or append if ``keep_loaded``."""
    export_df = lake.export.read_for_serving().withColumn("load_id", F.lit(load_id))
    replace_tables({lake.serving: export_df}, whole=not keep_loaded)


def append_files(lake: Lake, source: str, force: bool = False) -> int:
    """Append the CSV files at ``source`` to the serving table and return the number of rows loaded.

    Files already in the load log are skipped unless ``force`` is set. Rows are not deduplicated, so
    overlapping exports produce duplicate provider-days.
    """
    return append_lines(
        lake, read_lines(lake.spark, source), f"load-{uuid.uuid4().hex}", force
    )


def append_lines(lake: Lake, lines: DataFrame, load_id: str, force: bool) -> int:
    """Route newly read CSV lines to the serving or quarantine table, and record their files in the load log.

    All three tables are partitioned by load, so retrying with the same ``load_id`` is idempotent.
    """
    with _number_and_classify_lines(lines) as classified:
        if not force:
            classified = classified.join(
                lake.load_log.read(), ["file_name", "exported_at"], "left_anti"
            )
        outputs = {
            lake.serving: serving.select_loaded_rows(classified),
            lake.rejected_lines: serving.rejected_lines(classified),
            # Write the load log last so an interrupted load is never skipped as complete.
            lake.load_log: serving.load_log(classified),
        }
        outputs_with_load_id = {
            table: df.withColumn("load_id", F.lit(load_id))
            for table, df in outputs.items()
        }
        loaded_count, rejected_count, file_count = replace_tables(
            outputs_with_load_id, whole=False
        ).values()
    log.info(
        "Loaded %d rows from %d files and rejected %d lines",
        loaded_count,
        file_count,
        rejected_count,
    )
    return loaded_count


def upsert_files(lake: Lake, source: str) -> None:
    """Upsert the exports at ``source``, keeping the latest record for each provider-day.

    Only the dates present in an export are read and rewritten. A stored row is only replaced by a newer one, so loads
    are idempotent and can run in any order.
    """
    table = lake.serving_upserted
    with _open_exports(lake.spark, source) as exports:
        for export_df, dates in exports:
            existing_df = table.read().filter(F.col("claim_date").isin(dates))
            count = table.replace_partitions(
                serving.get_latest_lines(existing_df.unionByName(export_df), *DAY_KEY)
            )
            log.info(
                "Upserted %d dates of %s, which now hold %d rows",
                len(dates),
                table.path,
                count,
            )


def replace_days(lake: Lake, source: str) -> None:
    """Load the exports at ``source``, oldest first, overwriting the date partitions present in each.

    This deletes provider-days that a later export omits for those dates. Other dates are not rewritten.
    """
    with _open_exports(lake.spark, source) as exports:
        for export_df, dates in exports:
            count = lake.serving_by_day.replace_partitions(export_df)
            log.info(
                "Replaced %d dates of %s with %d rows",
                len(dates),
                lake.serving_by_day.path,
                count,
            )


def build_mart(lake: Lake, loaded_by: LoadMode = "append") -> None:
    """Register the staged serving rows as the view ``staged_daily_billing`` and replace the fraud mart."""
    if loaded_by == "append":
        staged = serving.stage_serving_rows(lake.serving.read())
    else:
        staged = (
            lake.serving_upserted if loaded_by == "upsert" else lake.serving_by_day
        ).read()
    staged.createOrReplaceTempView(STAGING_VIEW)
    create_persistent_views(lake)
    lake.mart.overwrite(serving.build_fraud_mart(staged))


def build_dashboard(lake: Lake) -> None:
    """Rebuild the tables for both dashboard charts from the stored mart."""
    mart = lake.mart.read()
    replace_tables(
        {
            lake.series: serving.build_provider_series(mart),
            lake.spikes: serving.select_flagged_spikes(mart),
        }
    )


@contextmanager
def _number_and_classify_lines(lines: DataFrame) -> Iterator[DataFrame]:
    with numbered(serving.classify_lines(lines)) as classified:
        yield classified.withColumnRenamed("sent_at", "exported_at")


@contextmanager
def _open_exports(
    spark: SparkSession, source: str
) -> Iterator[Iterator[tuple[DataFrame, list]]]:
    """Yield each export's staged rows and dates, oldest first. Files with the same timestamp form one export."""
    with _number_and_classify_lines(read_lines(spark, source)) as classified:
        staged = serving.stage_serving_rows(
            serving.select_loaded_rows(classified)
        ).withColumn("export", F.unix_micros("exported_at"))
        with materialized(staged, "export") as df:
            exports = (
                df.groupBy("export")
                .agg(F.collect_set("claim_date"))
                .orderBy("export")
                .toLocalIterator()
            )
            yield (
                (df.filter(F.col("export") == export_time).drop("export"), dates)
                for export_time, dates in exports
            )
