"""Helpers for starting streaming queries with a file sink or a foreachBatch sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimtide.sources.tables import Table

# Trigger interval: long enough to avoid small files, short enough to alert within a minute.
DEFAULT_INTERVAL = "30 seconds"

# Pass as the interval to process all available data and then stop (the availableNow trigger).
UNTIL_DRAINED = None

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_append_stream(
    table: Table, stream_df: DataFrame, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append ``stream_df`` with exactly-once semantics. Only the query with this checkpoint may write to the table."""
    table.require_schema(stream_df)
    table.create()
    if table.partition_by:
        stream_df = stream_df.hint("rebalance", table.partition_by)
    return _build_stream_writer(stream_df, checkpoint, interval).start(
        table.path, "parquet", partitionBy=table.partition_by
    )


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its ID. An uncommitted batch is replayed on restart."""
    return (
        _build_stream_writer(stream_df, checkpoint, interval)
        .outputMode(output_mode)
        .foreachBatch(batch_handler)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


def _build_stream_writer(
    stream_df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True}
        if interval is UNTIL_DRAINED
        else {"processingTime": interval}
    )
    return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )
