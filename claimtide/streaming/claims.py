"""Ingest the claim stream into the bronze and silver tables.

Queries on this stream do not use watermarks. Claims are revised months later and some are dated far in the future, so
any lateness threshold would drop data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimtide.operators.bronze import rows_from_messages
from claimtide.operators.increments import build_silver_state
from claimtide.sources.lake import Lake
from claimtide.sources.tables import Table
from claimtide.streaming.batches import (
    DEFAULT_INTERVAL,
    UNTIL_DRAINED,
    start_append_stream,
    for_each_batch,
)


def start_bronze_ingest(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write exactly one bronze row per message to a table dedicated to this stream."""
    return start_append_stream(
        table, rows_from_messages(messages), checkpoint, interval
    )


def append_streamed_to_bronze(lake: Lake) -> None:
    """Append rows streamed since the last call to bronze. A restart may replay rows, which silver deduplicates."""
    if lake.streamed.exists():
        streamed_df = lake.spark.readStream.schema(lake.streamed.schema).parquet(
            lake.streamed.path
        )
        checkpoint = lake.checkpoint("absorb")
        for_each_batch(
            streamed_df,
            lambda batch_df, _: lake.bronze.append(batch_df),
            checkpoint,
            UNTIL_DRAINED,
        ).awaitTermination()


def start_silver_upsert(
    messages: DataFrame,
    lake: Lake,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert the latest row per claim from each micro-batch into the silver table.

    The table's precedence order resolves conflicts between incoming and existing rows, so the upsert is idempotent and
    does not read existing data.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        lake.merged_silver.merge(build_silver_state(batch_df))

    return for_each_batch(
        rows_from_messages(messages), upsert_batch, checkpoint, interval
    )
