"""Tables stored as plain Parquet folders, which any Spark job can read by path or, if registered, by catalog name.

Appends use Spark's native writer. Overwrites are staged next to the table and renamed into place once complete, so a
failed job leaves the table unchanged and a job can read the table it overwrites. Replaced data is retained in the
sibling folder ``_<table>/replaced``; nothing is deleted. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide import schemas
from claimtide.runtime.folders import Folder
from claimtide.runtime.literals import create_empty_df
from claimtide.runtime.parallel import run_concurrently

_FILE_SCHEMA = schemas.columns(data_file=schemas.TEXT, size_bytes=schemas.COUNT)
_ROW_LOCATION_SCHEMA = schemas.columns(_FILE_SCHEMA, row_index=schemas.COUNT)

# Folders that hold a committed overwrite until its renames finish: one for the full table, one for individual entries.
_NEXT_TABLE = "next-table"
_NEXT_ENTRIES = "next-entries"

# Marker file for a table-level compression codec. All writes use that codec, so existing file sizes predict new ones.
_CODEC_PREFIX = "_codec-"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types don't match the table schema."""


@dataclass(frozen=True)
class StagedWrite:
    """Data written to a staging folder but not yet published to the table."""

    folder: Folder
    row_count: int


def row_location_columns() -> list[Column]:
    """Return the file metadata columns that locate a row: ``data_file``, ``size_bytes`` and ``row_index``."""
    return [
        F.col("_metadata.file_path").alias("data_file"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.row_index").alias("row_index"),
    ]


class Table:
    """A table with a fixed schema, optionally partitioned by one column and registered in the catalog as ``name``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.name = name
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        parent, _, basename = self.path.rpartition("/")
        self._beside = Folder(spark, f"{parent}/_{basename}")

    # Reading.

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self.folder.exists() or self._beside.holds(_NEXT_TABLE)

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table doesn't exist yet."""
        return self.read_traced().select(self.schema.names)

    def read_traced(self) -> DataFrame:
        """Like :meth:`read`, plus :func:`row_location_columns`. Includes any overwrite interrupted while renaming."""
        if self._beside.holds(_NEXT_TABLE):
            return self._scan(self._beside / _NEXT_TABLE)
        if pending_partitions := (self._beside / _NEXT_ENTRIES).names(
            f"{self.partition_by}="
        ):
            is_unchanged = ~F.element_at(F.split("data_file", "/"), -2).isin(
                pending_partitions
            )
            return (
                self._scan(self.folder)
                .filter(is_unchanged)
                .union(self._scan(self._beside / _NEXT_ENTRIES))
            )
        if self.name and self.spark.catalog.tableExists(self.name):
            return (
                self.spark.table(self.name)
                .select("*", *row_location_columns())
                .to(schemas.columns(self.schema, _ROW_LOCATION_SCHEMA))
            )
        return self._scan(self.folder)

    def files(self) -> DataFrame:
        """List the path and size of each data file without reading its contents."""
        if not self.folder.exists():
            return create_empty_df(self.spark, _FILE_SCHEMA)
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select("_metadata.file_path", "length").toDF(
            *_FILE_SCHEMA.names
        )

    def entries(self, prefix: str) -> dict[str, Folder]:
        """Map each table folder entry that starts with ``prefix`` to its current parent folder, sorted by name."""
        has_pending_table = self._beside.holds(_NEXT_TABLE)
        folders = (
            [self._beside / _NEXT_TABLE]
            if has_pending_table
            else [self.folder, self._beside / _NEXT_ENTRIES]
        )
        folder_by_entry = {
            name: folder for folder in folders for name in folder.names(prefix)
        }
        return {name: folder_by_entry[name] for name in sorted(folder_by_entry)}

    # Writing.

    def create(self) -> None:
        """Create the folder and, for a named table, the catalog entry, if they don't exist."""
        self.finish_replacing()
        self.folder.create()
        if self.name and not self.spark.catalog.tableExists(self.name):
            partitioning = (
                f"partitioned by ({self.partition_by})" if self.partition_by else ""
            )
            options = (
                f"options (compression '{codec}')" if (codec := self._codec()) else ""
            )
            table_ddl = (
                f"({self.schema.toDDL()}) using parquet {options} {partitioning}"
            )
            self.spark.sql(
                f"create table identifier(?) {table_ddl} location ?",
                [self.name, self.path],
            )
            self._tell_catalog()

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        self.require_schema(df)
        self.create()
        if self.name:
            target_df = self.spark.table(self.name)
            self.require_schema(target_df)
            observed_df, observation = _observe_row_count(
                self._arranged(df).select(target_df.columns)
            )
            observed_df.write.insertInto(self.name)
        else:
            self._require_stored_schema()
            observed_df, observation = _observe_row_count(
                self._arranged(df).select(self.schema.names)
            )
            observed_df.write.parquet(
                self.path, "append", self.partition_by, self._codec()
            )
        return observation.get["rows"]

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table and return the number of rows written."""
        return self.publish(self.stage(self._arranged(df)), whole=True)

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df`` and return the number of rows written."""
        return self.publish(self.stage(self._arranged(df)), whole=False)

    def require_schema(self, df: DataFrame) -> None:
        """Raise :class:`SchemaMismatchError` unless ``df`` has exactly the table's columns and types."""
        expected = sorted(
            (field.name, field.dataType.simpleString()) for field in self.schema
        )
        if sorted(df.dtypes) != expected:
            mismatched = sorted(set(df.dtypes) ^ set(expected))
            raise SchemaMismatchError(
                f"Rows don't fit {self.path}; these columns differ: {mismatched}"
            )

    def stage(self, df: DataFrame, codec: str | None = None) -> StagedWrite:
        """Write ``df`` to a new staging folder next to the table, without repartitioning it.

        Once the write is published, its Parquet ``codec`` also applies to later writes to the table.
        """
        self.require_schema(df)
        staging_folder = self._beside / f"staged-{uuid.uuid4().hex}"
        observed_df, observation = _observe_row_count(df.select(self.schema.names))
        if codec := codec or self._codec():
            observed_df.write.parquet(
                staging_folder.path, partitionBy=self.partition_by, compression=codec
            )
            staging_folder.create_text(f"{_CODEC_PREFIX}{codec}", "")
        else:
            self._write(observed_df, staging_folder.path)
        return StagedWrite(staging_folder, observation.get["rows"])

    def publish(self, staged: StagedWrite, whole: bool) -> int:
        """Commit a staged write, replacing the entire table if ``whole`` is set, or else only same-named entries."""
        self.finish_replacing()
        staged.folder.move_to(self._beside / (_NEXT_TABLE if whole else _NEXT_ENTRIES))
        self.create()
        return staged.row_count

    def finish_replacing(self) -> None:
        """Complete the pending renames of a published overwrite, e.g. after a crash. Every write calls this first."""
        pending_table = self._beside / _NEXT_TABLE
        pending_entries = self._beside / _NEXT_ENTRIES
        if not pending_table.exists() and not pending_entries.exists():
            return
        backup_folder = self._beside / f"replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"

        def replace_with_backup(target: Folder, source: Folder, name: str) -> None:
            if target.exists():
                target.move_to(backup_folder / name)
            source.move_to(target)

        if pending_table.exists():
            replace_with_backup(self.folder, pending_table, "table")
        else:
            for name in pending_entries.names():
                replace_with_backup(self.folder / name, pending_entries / name, name)
            pending_entries.move_to(backup_folder / "_done")
        self._tell_catalog()

    def _codec(self) -> str | None:
        return next(
            (name.removeprefix(_CODEC_PREFIX) for name in self.entries(_CODEC_PREFIX)),
            None,
        )

    def _tell_catalog(self) -> None:
        if self.name and self.spark.catalog.tableExists(self.name):
            if self.partition_by:
                self.spark.sql(
                    "repair table identifier(?) sync partitions", [self.name]
                )
            self.spark.catalog.refreshTable(self.name)

    def _require_stored_schema(self) -> None:
        column = self.partition_by
        partition_cols = (
            [F.lit(None).cast(self.schema[column].dataType).alias(column)]
            if column
            else []
        )
        for name in self.folder.names(f"{column}=" if column else "part-")[:1]:
            self.require_schema(
                self.spark.read.parquet((self.folder / name).path).select(
                    "*", *partition_cols
                )
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column, so a small partition becomes one file and a skewed one spans several tasks."""
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by in df.columns
            else df
        )

    def _scan(self, folder: Folder) -> DataFrame:
        if not folder.exists():
            return create_empty_df(
                self.spark, schemas.columns(self.schema, _ROW_LOCATION_SCHEMA)
            )
        return (
            self.spark.read.schema(self.schema)
            .parquet(folder.path)
            .select(*self.schema.names, *row_location_columns())
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, partitionBy=self.partition_by)


def replace_tables(
    outputs: Mapping[Table, DataFrame], whole: bool = True
) -> dict[Table, int]:
    """Overwrite several tables in order, either fully or only the partitions in their data, and return the row counts.

    All writes are staged before any is published, so if one fails, no table changes.
    """
    write_tasks = [partial(table.stage, df) for table, df in outputs.items()]
    staged_writes = run_concurrently(next(iter(outputs)).spark, *write_tasks)
    return {
        table: table.publish(staged, whole)
        for table, staged in zip(outputs, staged_writes)
    }


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation
