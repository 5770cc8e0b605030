"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimtide.runtime.folders import ScratchFolder


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder. If unset, only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimtide-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession) -> str:
    """Return an unused folder path under the shared root. It is deleted when the application exits."""
    folder = ScratchFolder(spark, get_shared_root(spark))
    folder.remove_on_exit()
    return f"{folder.path}/workspace"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. The copy is deleted when the application exits.

    This truncates the lineage and, unlike a checkpoint, allows downstream column pruning and lets Spark choose join
    strategies based on the copy's actual size.
    """
    folder = ScratchFolder(rows.sparkSession, get_shared_root(rows.sparkSession))
    folder.remove_on_exit()
    return _write_and_reload(rows, folder)


@contextmanager
def materialized(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the block exits. Intended for long-running jobs.

    When iterating over the values of a column, pass it as ``partition_by`` so that partition pruning ensures each
    row is read only once.
    """
    folder = ScratchFolder(rows.sparkSession, get_shared_root(rows.sparkSession))
    try:
        yield _write_and_reload(rows, folder, partition_by)
    finally:
        folder.remove()


def _write_and_reload(
    rows: DataFrame, folder: ScratchFolder, partition_by: str | None = None
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
