"""File layout maintenance: small-file compaction and clustering claims by provider.

A rewrite is only published once it is complete, so an interrupted rewrite does not affect readers.
"""

import logging
import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.runtime.literals import create_literal_df
from claimtide.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 1024**3

# A single task fetches and sorts each clustered file. This many claims use about 250 MB of task memory.
CLUSTERED_FILE_ROWS = 1_000_000

_TASK_ASSIGNMENT_SCHEMA = schemas.columns(
    partition=schemas.TEXT, first_task=schemas.COUNT, tasks=schemas.COUNT
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class CompactionResult:
    """Data file counts before and after compaction."""

    files_before: int
    files_after: int


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
    """Compact partitions into files of about ``target_bytes``, skipping partitions that have no excess files."""
    table.finish_replacing()
    partition_value = F.nullif(
        F.regexp_extract("data_file", f"/{table.partition_by}=([^/]*)/[^/]+$", 1),
        F.lit(_NULL_PARTITION),
    )
    target_file_count = F.ceil(F.sum("size_bytes") / target_bytes).alias("needed")
    # Collects only one row per partition.
    partitions = (
        table.files()
        .groupBy(partition_value.alias("value"))
        .agg(F.count("*").alias("files"), target_file_count)
        .collect()
    )
    files_before = sum(partition.files for partition in partitions)
    if not (
        fragmented_partitions := [
            partition for partition in partitions if partition.files > partition.needed
        ]
    ):
        return CompactionResult(files_before, files_before)
    compacted_df = _repartition_by_output_file(table, fragmented_partitions).select(
        table.schema.names
    )
    table.publish(table.stage(compacted_df), whole=not table.partition_by)
    files_after = table.files().count()
    log.info("Compacted %s from %d to %d files", table.path, files_before, files_after)
    return CompactionResult(files_before, files_after)


def cluster_by_provider(
    source: Table,
    target: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 8,
) -> None:
    """Overwrite the unpartitioned ``target`` with ``source`` sorted by provider. They may be the same table.

    Clustering lets a provider lookup skip most files. The range partitioning key also includes the date and a hash
    of the row's position, so a skewed provider, or even duplicates of one row, can span several normal-sized files.
    Size on disk is a poor estimate of memory use, so files are also capped at about ``CLUSTERED_FILE_ROWS`` rows.
    """
    size_bytes = source.files().agg(F.sum("size_bytes")).first()[0] or 0
    num_files = max(
        min_files,
        math.ceil(size_bytes / target_bytes),
        math.ceil(source.read().count() / CLUSTERED_FILE_ROWS),
    )
    sort_columns = ["provider_id", "submitted_date"]
    df = source.read_traced().select(
        *target.schema.names, _row_hash().alias("row_hash")
    )
    target.overwrite(
        df.repartitionByRange(num_files, *sort_columns, "row_hash")
        .sortWithinPartitions(*sort_columns)
        .drop("row_hash")
    )
    log.info("Clustered %s by provider into up to %d files", target.path, num_files)


def _repartition_by_output_file(table: Table, partitions: list[Row]) -> DataFrame:
    """Repartition the given partitions to one task per output file, so large partitions are written in parallel."""
    df = table.read_traced()
    file_counts = [partition.needed for partition in partitions]
    if not table.partition_by:
        return df.repartition(sum(file_counts), _row_hash())
    values = [partition.value for partition in partitions]
    assignments = [
        dict(zip(_TASK_ASSIGNMENT_SCHEMA.names, row))
        for row in zip(values, accumulate(file_counts, initial=0), file_counts)
    ]
    partition_col = F.col(table.partition_by).cast("string")
    filtered_df = df.filter(
        partition_col.isin(values) | (partition_col.isNull() & F.lit(None in values))
    )
    # Safe to broadcast: the task assignments have one row per partition and are already on the driver.
    assigned_df = filtered_df.join(
        F.broadcast(
            create_literal_df(table.spark, assignments, _TASK_ASSIGNMENT_SCHEMA)
        ),
        partition_col.eqNullSafe(F.col("partition")),
    )
    return assigned_df.repartitionById(
        sum(file_counts),
        (F.col("first_task") + F.pmod(_row_hash(), "tasks")).cast("int"),
    )


def _row_hash() -> Column:
    """Hash the row's file and index. The hash differs between duplicate rows and is stable across task retries."""
    return F.xxhash64("data_file", "row_index")
