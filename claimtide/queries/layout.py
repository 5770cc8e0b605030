"""Queries for the bronze file layout and its effect on partition pruning and data skipping."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.times import utc_date
from claimtide.operators import layout
from claimtide.operators.bronze import rows_from_lines, with_submitted_date
from claimtide.operators.checks import value_counts
from claimtide.plans import maintenance
from claimtide.runtime.literals import create_literal_df
from claimtide.runtime.scans import measure_scan
from claimtide.runtime.scratch import materialized, new_workspace_path
from claimtide.sources.datasets import Dataset
from claimtide.sources.tables import Table

FIRST_DATE = date(2026, 3, 1)
LAST_DATE = date(2026, 3, 7)
PROFILED_APPENDS = 3

_SCAN_METRIC_COLUMNS = (
    "files_total",
    "files_read",
    "bytes_total",
    "bytes_read",
    "rows_read",
    "rows_matched",
)
_PROFILE_SCHEMA = schemas.columns(
    layout=schemas.TEXT,
    query_name=schemas.TEXT,
    **dict.fromkeys(_SCAN_METRIC_COLUMNS, schemas.COUNT)
)


def bronze_date_range_scan(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Read the raw rows in a date range, using partition pruning to skip other dates."""
    return (
        _write_claims_table(spark, data_dir)
        .read()
        .filter(F.col("submitted_date").between(first, last))
    )


def bronze_table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, provider range, file count, size and directory of each date partition."""
    return layout.describe_partitions(
        _write_claims_table(spark, data_dir).read_traced()
    )


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Append to bronze once per landing day, compact the table, and return each row with its data file."""
    lines = Dataset(spark, data_dir).landing_lines.withColumn(
        "landed_on", utc_date("landed_at")
    )
    table = _create_scratch_table(spark)
    days = sorted(day for (day,) in lines.select("landed_on").distinct().collect())
    with materialized(
        rows_from_lines(lines, "landed_on"), partition_by="landed_on"
    ) as landing_df:
        for day in days:
            table.append(landing_df.filter(F.col("landed_on") == day).drop("landed_on"))
    maintenance.compact(table, target_bytes)
    return table.read_traced().select(*schemas.BRONZE.names, "data_file")


def bronze_cluster_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the claims by provider and return each row with its data file."""
    table = _write_claims_table(spark, data_dir, partitioned=False)
    maintenance.cluster_by_provider(table, table)
    return table.read_traced().select(*schemas.CLAIM.names, "data_file")


def file_skipping_profile(
    spark: SparkSession, data_dir: str, first: date = FIRST_DATE, last: date = LAST_DATE
) -> DataFrame:
    """Collect scan metrics for a full scan, a date range filter and a provider lookup under three file layouts.

    The table is profiled after several appends, after compaction and after clustering. The lookup uses the provider
    with the most rows. Partition pruning skips the files of other dates. Spark opens every file of a clustered table
    but only decodes the parts that may contain the provider, which is reflected in ``rows_read``.
    """
    claims = with_submitted_date(Dataset(spark, data_dir).claims)
    top_provider_df = value_counts(claims, "provider_id").agg(
        F.max_by("provider_id", F.struct("row_count", "provider_id"))
    )
    predicates = {
        "unfiltered": F.lit(True),
        "date_range": F.col("submitted_date").between(first, last),
        "provider": F.col("provider_id") == F.lit(top_provider_df.first()[0]),
    }
    scan_metrics = []

    def profile_layout(layout_name: str, table: Table) -> None:
        file_count, size_bytes = (
            table.files().agg(F.count("*"), F.sum("size_bytes")).first()
        )
        df = table.read()
        totals = {
            "layout": layout_name,
            "files_total": file_count,
            "bytes_total": size_bytes or 0,
        }
        for query_name, predicate in predicates.items():
            scan_metrics.append(
                totals
                | {"query_name": query_name}
                | asdict(measure_scan(df.filter(predicate)))
            )

    partitioned_table = _create_scratch_table(spark)
    clustered_table = _create_scratch_table(spark, partitioned=False)
    for bucket in range(PROFILED_APPENDS):
        partitioned_table.append(
            claims.filter(F.pmod(F.xxhash64("claim_id"), PROFILED_APPENDS) == bucket)
        )
    profile_layout("appended", partitioned_table)
    maintenance.compact(partitioned_table)
    profile_layout("compacted", partitioned_table)
    maintenance.cluster_by_provider(partitioned_table, clustered_table)
    profile_layout("clustered", clustered_table)
    return create_literal_df(spark, scan_metrics, _PROFILE_SCHEMA)


def _create_scratch_table(spark: SparkSession, partitioned: bool = True) -> Table:
    return Table(
        spark,
        new_workspace_path(spark),
        schemas.BRONZE,
        "submitted_date" if partitioned else None,
    )


def _write_claims_table(
    spark: SparkSession, data_dir: str, partitioned: bool = True
) -> Table:
    table = _create_scratch_table(spark, partitioned)
    table.overwrite(with_submitted_date(Dataset(spark, data_dir).claims))
    return table
