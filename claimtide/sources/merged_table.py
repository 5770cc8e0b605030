"""Merge-on-read tables with one current row per key."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide import schemas
from claimtide.operators.changes import drop_noop_changes
from claimtide.runtime.literals import create_empty_df
from claimtide.sources.tables import Table

NO_MERGE = -1

# A single task reads and sorts an entire bucket. This many rows use about 100 MB of task memory.
BUCKET_ROWS = 250_000

_PARTITION_PREFIX = "merge_no="
_BUCKETS_MARKER_PREFIX = "_buckets-"

# The catalog stores views as SQL text, so this duplicates the logic of ``MergedTable.read``.
_CURRENT_ROWS_SQL = """
    select {columns}
    from (select inline(array(max_by(struct({columns}, is_deleted), struct({order})))) from {merges} group by {key})
    where not is_deleted
"""


class MergedTable(Table):
    """A bucketed Spark table where each merge adds a partition containing the changed rows.

    The current row for a key ranks highest by the SQL expressions in ``newest_by``, with ties going to the latest
    merge. A row with ``is_deleted`` set is a tombstone. The table is bucketed by its first key column, so neither
    resolving current rows nor joining an increment shuffles it. Each rebuild uses at least one bucket per cluster core.

    If ``view`` is set, a catalog view of that name exposes only the current rows to other jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        view: str | None = None,
    ):
        storage_schema = schemas.columns(
            columns, is_deleted=schemas.FLAG, merge_no=schemas.COUNT
        )
        super().__init__(spark, path, storage_schema, "merge_no")
        self.columns = columns
        self.key = list(key)
        self._newest_by = newest_by
        self.view = view
        self._buckets = self._stored_buckets()

    def last_merge(self) -> int:
        """Return the latest merge number, or ``NO_MERGE`` if there is none."""
        return max(self._merges(), default=NO_MERGE)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``among`` on the first key column."""
        return (
            self.states(among).filter(~F.col("is_deleted")).select(self.columns.names)
        )

    def states(self, among: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read`, but include tombstones and the ``is_deleted`` column."""
        return (
            self._stored(among)
            .groupBy(self.key)
            .agg(self._newest(F.lit(True)).alias("row"))
            .select("row.*")
        )

    def changes(self, after: int, through: int | None = None) -> DataFrame:
        """Return the net change per key between two merges: the key with its ``before`` and ``after`` rows."""
        if NO_MERGE < after < min(self._merges(), default=NO_MERGE):
            raise ValueError(f"{self.path} was started anew after merge {after}")
        merge_no = F.col("merge_no")
        through = self.last_merge() if through is None else through
        changed_df = self._stored().filter(merge_no.between(after + 1, through))
        images = {
            "before": self._newest(merge_no <= after),
            "after": self._newest(merge_no <= through),
        }
        images_df = (
            self._stored(changed_df)
            .groupBy(self.key)
            .agg(*[row.alias(name) for name, row in images.items()])
        )
        active_images = {
            name: F.when(
                ~F.col(name)["is_deleted"], F.col(name).dropFields("is_deleted")
            )
            for name in images
        }
        return drop_noop_changes(images_df.withColumns(active_images))

    def stored_rows(self) -> int:
        """Count the rows in the table's files, including superseded rows and tombstones."""
        return self._stored().count()

    def buckets_for(self, row_count: int) -> int:
        """Return the number of buckets needed for ``row_count`` rows."""
        return max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(row_count / BUCKET_ROWS),
        )

    def start(
        self, df: DataFrame, merge_no: int = 0, buckets: int | None = None
    ) -> int:
        """Overwrite the table and return the row count. Input already partitioned into its ``buckets`` isn't shuffled."""
        self._buckets = buckets or self.buckets_for(0)
        return self._add(df, merge_no, whole=True)

    def merge(self, df: DataFrame, merge_no: int | None = None) -> int:
        """Write ``df`` as the next merge, or overwrite merge ``merge_no`` if given, and return the row count."""
        self._buckets = self._stored_buckets()
        return self._add(
            df,
            self.last_merge() + 1 if merge_no is None else merge_no,
            whole=not self.exists(),
        )

    def drop_outdated(self) -> None:
        """Compact the table to one row per key, adjusting the bucket count to its current size.

        Changes before the latest merge can no longer be queried afterwards.
        """
        if len(self._merges()) > 1:
            self.start(
                self.states(), self.last_merge(), self.buckets_for(self.stored_rows())
            )

    def _add(self, df: DataFrame, merge_no: int, whole: bool) -> int:
        df = (
            df
            if "is_deleted" in df.columns
            else df.withColumn("is_deleted", F.lit(False))
        )
        versioned_df = df.withColumn("merge_no", F.lit(merge_no)).to(self.schema)
        staged = self.stage(versioned_df.repartition(self._buckets, self.key[0]))
        # Create the partition folder even for an empty merge, since it marks the merge as complete.
        (staged.folder / f"{_PARTITION_PREFIX}{merge_no}").create()
        if whole:
            staged.folder.create_text(f"{_BUCKETS_MARKER_PREFIX}{self._buckets}", "")
        return self.publish(staged, whole)

    def _newest(self, condition: Column) -> Column:
        row = F.struct(*self.columns.names, "is_deleted")
        return F.max_by(
            row, F.when(condition, F.struct(*map(F.expr, self._newest_by), "merge_no"))
        )

    def _merges(self) -> list[int]:
        return [
            int(name.removeprefix(_PARTITION_PREFIX))
            for name in self.entries(_PARTITION_PREFIX)
        ]

    def _stored_buckets(self) -> int:
        bucket_counts = (
            int(name.removeprefix(_BUCKETS_MARKER_PREFIX))
            for name in self.entries(_BUCKETS_MARKER_PREFIX)
        )
        return next(bucket_counts, self.spark.sparkContext.defaultParallelism)

    def _stored(self, among: DataFrame | None = None) -> DataFrame:
        """Read all row versions across merges, optionally semi-joined with ``among`` on the first key column."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        self.create()
        df = self.spark.table(self._enter_merges())
        bucket_col = self.key[0]
        if among is None:
            return df
        # If the keys had more partitions than the table has buckets, Spark would shuffle the table for the join.
        keys_df = (
            among.select(bucket_col)
            .distinct()
            .repartition(self._stored_buckets(), bucket_col)
        )
        return df.join(keys_df, bucket_col, "left_semi")

    def _enter_merges(self) -> str:
        """Register the folder as a table and return its name. Spark only reads bucketing metadata from the catalog."""
        base_name = (
            self.view or f"claimtide_{uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex}"
        )
        buckets = self._stored_buckets()
        name = f"{base_name}_merges_{buckets}"
        layout = f"using parquet partitioned by (merge_no) clustered by ({self.key[0]}) into {buckets} buckets"
        self.spark.sql(
            f"create table if not exists {name} ({self.schema.toDDL()}) {layout} location ?",
            [self.path],
        )
        self.spark.sql(f"repair table {name} sync partitions")
        return name

    def _tell_catalog(self) -> None:
        if self.view:
            column_lists = {
                "columns": self.columns.names,
                "order": [*self._newest_by, "merge_no"],
                "key": self.key,
            }
            sql_parts = {
                part: ", ".join(names) for part, names in column_lists.items()
            } | {"merges": self._enter_merges()}
            self.spark.sql(
                f"create or replace view {self.view} as {_CURRENT_ROWS_SQL.format(**sql_parts)}"
            )

    def _write(self, df: DataFrame, path: str) -> None:
        temp_table = f"claimtide_{uuid.uuid4().hex}"
        writer = df.write.partitionBy("merge_no").bucketBy(self._buckets, self.key[0])
        writer.saveAsTable(temp_table, "parquet", path=path, compression="zstd")
        self.spark.sql(f"drop table {temp_table}")
