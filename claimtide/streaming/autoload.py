"""Load export files into the serving table as they arrive."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from claimtide.plans.serving import append_lines
from claimtide.runtime.folders import Folder
from claimtide.sources.lake import Lake
from claimtide.sources.line_files import stream_lines
from claimtide.streaming.batches import DEFAULT_INTERVAL, for_each_batch


def start_autoload(
    source: str, lake: Lake, checkpoint: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Load each new CSV file under ``source`` exactly once. Files must be fully written before being moved there.

    The load ID is derived from the stream and batch IDs, so a replayed micro-batch overwrites its own rows.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(Folder(lake.spark, checkpoint).read_text("metadata"))[
            "id"
        ]
        append_lines(lake, batch_df, f"stream-{stream_id}-{batch_id}", force=True)

    return for_each_batch(
        stream_lines(lake.spark, source), load_batch, checkpoint, interval
    )
