"""The versioned bronze table: raw claim rows with their current amounts, plus time travel for audits.

History is stored inline. ``added_in`` holds the version that inserted a row, and ``amounts`` holds a corrected row's
amount history. As a result, reading any version takes one scan and no join, compaction preserves all versions, and a
plain Parquet reader sees the current rows. Corrections are copy-on-write: they rewrite the affected date partitions.

Metadata is stored next to the partitions, hidden from Spark's readers: a small marker file per version, the applied
correction requests, and a digest of each corrected row, used to detect redeliveries.
"""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide import schemas
from claimtide.operators import corrections
from claimtide.operators.joins import skew_aware_join, bloom_filtered_join
from claimtide.runtime.folders import Folder
from claimtide.runtime.literals import create_empty_df
from claimtide.runtime.parallel import run_concurrently
from claimtide.sources.tables import Table

_STORAGE_SCHEMA = schemas.columns(
    schemas.BRONZE, added_in=schemas.COUNT, amounts=corrections.AMOUNT_HISTORY_TYPE
)
_APPLIED_CORRECTIONS_SCHEMA = schemas.columns(schemas.CORRECTION, version=schemas.COUNT)
_CORRECTED_AMOUNTS_SCHEMA = schemas.columns(
    as_sent=schemas.TEXT, claim_id=schemas.TEXT, amounts=corrections.AMOUNT_HISTORY_TYPE
)

_VERSION_MARKER_PREFIX = "_version-"

# A load that would average fewer rows per file than this is coalesced or, failing that, rebalanced by date.
MIN_FILE_ROWS = 5_000

# Each write task sorts its rows by date. This many rows take about 200 MB of task memory.
_ROWS_PER_TASK = 750_000


@dataclass(frozen=True)
class Version:
    """Metadata for one table version, effective from ``committed_at``. The initial load has no start time."""

    version_no: int = -1
    operation: str | None = None
    written_at: str | None = None
    committed_at: str | None = None
    table_rows: int = 0
    corrections: int = 0
    rows_matched: int = 0
    rows_changed: int = 0
    restored_version: int | None = None

    def followed_by(
        self,
        operation: str,
        commit_time: datetime | None,
        added_rows: int = 0,
        **extra_fields: int,
    ) -> "Version":
        """Return the next version. Commit times never decrease, so reads as of a past timestamp stay stable."""
        if commit_time and self.committed_at:
            commit_time = max(commit_time, datetime.fromisoformat(self.committed_at))
        timestamps = (
            datetime.now(UTC).isoformat(),
            commit_time and commit_time.isoformat(),
        )
        return Version(
            self.version_no + 1,
            operation,
            *timestamps,
            self.table_rows + added_rows,
            **extra_fields,
        )


class BronzeTable:
    """Versioned raw claims stored in ``table``, partitioned by ``submitted_date`` by default."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        partitioned: bool = True,
    ):
        self.table = Table(
            spark,
            path,
            _STORAGE_SCHEMA,
            "submitted_date" if partitioned else None,
            name,
        )
        self.spark, self.path = spark, self.table.path

    # Versions.

    def marker_names(self) -> list[str]:
        """Return the version marker file names, oldest first."""
        return list(self.table.entries(_VERSION_MARKER_PREFIX))

    def versions(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [
            _read_version_marker(*marker)
            for marker in self.table.entries(_VERSION_MARKER_PREFIX).items()
        ]

    def latest(self) -> Version:
        """Return the latest version, or a placeholder numbered -1 if there is none."""
        markers = self.table.entries(_VERSION_MARKER_PREFIX)
        return _read_version_marker(*markers.popitem()) if markers else Version()

    def version_at(self, as_of: datetime) -> int:
        """Return the latest version number committed at or before ``as_of`` (UTC if naive), defaulting to 0."""
        as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)
        commit_times = {
            version.version_no: version.committed_at
            for version in self.versions()
            if version.committed_at
        }
        return max(
            (
                version_no
                for version_no, commit_time in commit_times.items()
                if datetime.fromisoformat(commit_time) <= as_of
            ),
            default=0,
        )

    # Reading.

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return (
            self.table.read() if version is None else self.read_traced(version)
        ).select(schemas.BRONZE.names)

    def read_traced(self, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, plus each row's location and the ``last_version`` that inserted or updated it."""
        df = self.table.read_traced()
        history_entry = F.try_element_at("amounts", F.lit(-1))
        if version is not None:
            self._require(version)
            df = df.filter(F.col("added_in") <= version)
            history_entry = corrections.amount_entry_as_of(version)
        amount = F.when(F.col("amounts").isNull(), F.col("billed_amount")).otherwise(
            history_entry["amount"]
        )
        columns = {
            "billed_amount": amount,
            "last_version": F.greatest(history_entry["set_in"], "added_in"),
        }
        return df.withColumns(columns).drop("added_in", "amounts")

    def amount_changes(self, old_version: int, new_version: int) -> DataFrame:
        """Return the rows of ``old_version`` whose amount differs in ``new_version``, with both amounts."""
        self._require(old_version, new_version)
        if new_version < old_version:
            raise ValueError(
                f"Version {new_version} of {self.path} doesn't follow from version {old_version}"
            )
        old_amount, new_amount = (
            corrections.amount_entry_as_of(version)["amount"]
            for version in (old_version, new_version)
        )
        changed_df = self.table.read().filter(
            (F.col("added_in") <= old_version) & ~old_amount.eqNullSafe(new_amount)
        )
        amount_columns = old_amount.alias("old_billed_amount"), new_amount.alias(
            "new_billed_amount"
        )
        return changed_df.select(
            "claim_id", "provider_id", "submitted_at", *amount_columns
        )

    def corrected_claims(self, after: int) -> DataFrame:
        """Return all rows of the claims whose amounts were corrected or restored in a version later than ``after``."""
        claim_ids = (
            self._hidden("_corrected", _CORRECTED_AMOUNTS_SCHEMA)
            .filter(F.array_max("amounts.version") > after)
            .select("claim_id")
        )
        df = self.table.read_traced()
        position = F.col("row_index")
        matched_df = bloom_filtered_join(
            df,
            claim_ids.distinct(),
            "claim_id",
            at_most=claim_ids.count(),
            position=position,
        )
        return matched_df.select(schemas.BRONZE.names)

    def applied_requests(self) -> DataFrame:
        """Return every correction since the last overwrite, including rolled-back ones, with its ``version``."""
        return self._hidden("_requests", _APPLIED_CORRECTIONS_SCHEMA)

    # Writing.

    def require_schema(self, df: DataFrame) -> None:
        """Raise ``SchemaMismatchError`` unless ``df`` has exactly the bronze columns."""
        self.table.require_schema(_with_version_columns(df, 0))

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, restarting its history at version 0, and return the row count."""
        partitioned_df = _partition_for_write(df) if self.table.partition_by else df
        staged = self.table.stage(
            _with_version_columns(partitioned_df, 0), codec="zstd"
        )
        _write_version_markers(
            staged.folder, [Version().followed_by("WRITE", None, staged.row_count)]
        )
        return self.table.publish(staged, whole=True)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as a new version and return its row count. Exact redeliveries inherit earlier corrections."""
        self.require_schema(df)
        base_version = self.latest()
        df = _with_version_columns(df, base_version.version_no + 1)
        if self.table.entries("_corrected"):
            histories = self._hidden("_corrected", _CORRECTED_AMOUNTS_SCHEMA).select(
                "as_sent", F.col("amounts").alias("inherited")
            )
            df = df.withColumn("as_sent", _source_row_digest())
            position = F.spark_partition_id()
            df = skew_aware_join(
                df,
                histories,
                "as_sent",
                "left",
                at_most=histories.count(),
                position=position,
            )
            df = corrections.with_amount_history(df, F.col("inherited")).select(
                _STORAGE_SCHEMA.names
            )
        row_count = self.table.append(df)
        _write_version_markers(
            self.table.folder,
            [base_version.followed_by("APPEND", datetime.now(UTC), row_count)],
        )
        return row_count

    def correct(
        self, requests: DataFrame, commit_times: Sequence[datetime]
    ) -> list[Version]:
        """Commit one version per zero-based ``batch`` of correction requests, effective at ``commit_times[batch]``."""
        versions = [self.latest()]
        versioned_requests = requests.withColumn(
            "version", F.col("batch") + versions[0].version_no + 1
        ).to(_APPLIED_CORRECTIONS_SCHEMA)
        batch_sizes = dict(requests.groupBy("batch").count().collect())
        for batch, commit_time in enumerate(commit_times):
            versions.append(
                versions[-1].followed_by(
                    "UPDATE", commit_time, corrections=batch_sizes.get(batch, 0)
                )
            )
        return self._rewrite(
            corrections.apply_amount_corrections(
                self.table.read_traced(), versioned_requests
            ),
            versions[1:],
            versioned_requests,
        )

    def restore(self, version: int) -> Version:
        """Roll back all corrections since ``version`` in a new version, unless the latest is already that restore.

        Rows appended since then are preserved, as are all intermediate versions.
        """
        self._require(version)
        base_version = self.latest()
        if base_version.restored_version == version:
            return base_version
        new_version = base_version.followed_by(
            "RESTORE", datetime.now(UTC), restored_version=version
        )
        restored_df = corrections.restore_amounts(
            self.table.read(), version, new_version.version_no
        )
        return self._rewrite(
            restored_df,
            [new_version],
            create_empty_df(self.spark, _APPLIED_CORRECTIONS_SCHEMA),
        )[0]

    def _rewrite(
        self, df: DataFrame, versions: list[Version], requests: DataFrame
    ) -> list[Version]:
        """Rewrite the date partitions where ``df`` has amounts from the new ``versions``, and write their markers."""
        base_version_no = versions[0].version_no - 1
        is_full_rewrite = not self.table.partition_by
        is_affected = F.array_max("amounts.version") > base_version_no
        date_col = F.col("submitted_date")
        if not is_full_rewrite:
            affected_dates = [
                day
                for (day,) in df.filter(is_affected)
                .select(date_col)
                .distinct()
                .collect()
            ]
            df = df.filter(
                date_col.isin(affected_dates)
                | (date_col.isNull() & F.lit(None in affected_dates))
            )
        staged = self.table.stage(df.select(_STORAGE_SCHEMA.names))
        affected_df = (
            self.spark.read.schema(_STORAGE_SCHEMA)
            .parquet(staged.folder.path)
            .filter(is_affected)
        )

        histories = self._hidden("_corrected", _CORRECTED_AMOUNTS_SCHEMA).union(
            affected_df.select(_source_row_digest(), "claim_id", "amounts")
        )
        longest_histories = histories.groupBy("as_sent", "claim_id").agg(
            F.max_by("amounts", F.size("amounts")).alias("amounts")
        )
        change_counts, *_ = run_concurrently(
            self.spark,
            corrections.count_changes_by_version(affected_df, base_version_no).collect,
            lambda: longest_histories.write.parquet(
                f"{staged.folder.path}/_corrected/rows"
            ),
            lambda: self.applied_requests()
            .union(requests)
            .write.parquet(f"{staged.folder.path}/_requests/rows"),
        )
        metrics_by_version = {
            version_no: {"rows_matched": matched, "rows_changed": changed}
            for version_no, matched, changed in change_counts
        }
        versions = [
            replace(version, **metrics_by_version.get(version.version_no, {}))
            for version in versions
        ]
        _write_version_markers(
            staged.folder, self.versions() + versions if is_full_rewrite else versions
        )
        self.table.publish(staged, is_full_rewrite)
        return versions

    def _hidden(self, name: str, schema: StructType) -> DataFrame:
        if folder := self.table.entries(name).get(name):
            return self.spark.read.schema(schema).parquet(f"{folder.path}/{name}/rows")
        return create_empty_df(self.spark, schema)

    def _require(self, *versions: int) -> None:
        if missing := set(versions) - set(range(self.latest().version_no + 1)):
            raise LookupError(f"{self.path} has no version {min(missing)}")


def _partition_for_write(df: DataFrame) -> DataFrame:
    """Partition ``df`` to avoid small files, given that each task writes one file per date.

    Shuffle only if coalescing isn't enough. Coalescing keeps enough tasks to use all cores and fit in task memory.
    """
    by_task_and_date = df.select(
        F.spark_partition_id().alias("task"), "submitted_date"
    ).groupBy("task", "submitted_date")
    date_stats = (
        by_task_and_date.count()
        .groupBy("submitted_date")
        .agg(F.count("*").alias("files"), F.sum("count").alias("rows"))
    )
    # Collects at most one row per task, regardless of the number of dates.
    file_count_histogram = (
        date_stats.groupBy("files")
        .agg(F.count("*").alias("dates"), F.sum("rows").alias("rows"))
        .collect()
    )
    row_count = sum(bucket.rows for bucket in file_count_histogram)
    if row_count >= MIN_FILE_ROWS * sum(
        bucket.dates * bucket.files for bucket in file_count_histogram
    ):
        return df
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / _ROWS_PER_TASK),
    )
    if row_count >= MIN_FILE_ROWS * sum(
        bucket.dates * min(bucket.files, num_partitions)
        for bucket in file_count_histogram
    ):
        return df.coalesce(num_partitions)
    return df.hint("rebalance", "submitted_date")


def _with_version_columns(df: DataFrame, version: int) -> DataFrame:
    added_in = F.lit(version).cast(schemas.COUNT).alias("added_in")
    return df.select(
        "*",
        added_in,
        F.lit(None).cast(corrections.AMOUNT_HISTORY_TYPE).alias("amounts"),
    )


def _source_row_digest() -> Column:
    """Return an MD5 digest of the row as originally sent, before any corrections."""
    original_amount = F.when(
        F.col("amounts").isNull(), F.col("billed_amount")
    ).otherwise(F.get("amounts", 0)["amount"])
    fields = F.struct(*schemas.CLAIM.names).withField("billed_amount", original_amount)
    return F.md5(F.to_json(fields)).alias("as_sent")


def _write_version_markers(folder: Folder, versions: Iterable[Version]) -> None:
    for version in versions:
        folder.create_text(
            f"{_VERSION_MARKER_PREFIX}{version.version_no:010d}.json",
            json.dumps(asdict(version)),
        )


def _read_version_marker(name: str, folder: Folder) -> Version:
    return Version(**json.loads(folder.read_text(name)))
