"""Queries that run each streaming job until it has processed all available input."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators.serving import aggregate_load_log_by_file
from claimtide.operators.silver import clean_claims
from claimtide.plans import incremental
from claimtide.sources.datasets import Dataset
from claimtide.sources.lake import Lake
from claimtide.sources.topics import FolderTopic
from claimtide.streaming.autoload import start_autoload
from claimtide.streaming.batches import UNTIL_DRAINED
from claimtide.streaming.billing import start_daily_billing
from claimtide.streaming.claims import start_bronze_ingest, start_silver_upsert
from claimtide.streaming.repeats import start_repeat_alerts
from claimtide.streaming.watches import start_monitor, start_price_alerts

FIRST_STOP_AT = datetime(2026, 4, 8, tzinfo=UTC)


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into bronze and return the table, with one raw row per message."""
    lake = Lake.fresh(spark)
    _ingest(Dataset(spark, data_dir).message_stream, lake)
    return lake.streamed.read()


def bronze_stream_restart(
    spark: SparkSession, data_dir: str, first_stop_at: datetime = FIRST_STOP_AT
) -> DataFrame:
    """Return bronze row counts per date after each of three ingest runs that share a checkpoint.

    Messages received before ``first_stop_at`` are published for the first run and the rest for the second. The
    third run has no new messages.
    """
    messages = Dataset(spark, data_dir).messages
    lake = Lake.fresh(spark)
    topic = FolderTopic(lake.path("topic"))
    is_before_cutoff = F.col("received_at") < F.lit(first_stop_at)
    snapshots = {}
    for run, new_messages in enumerate(
        [messages.filter(is_before_cutoff), messages.filter(~is_before_cutoff), None],
        start=1,
    ):
        if new_messages is not None:
            topic.send(new_messages)
        _ingest(topic.read_stream(spark), lake)
        snapshots[run] = lake.streamed.read().select(
            "submitted_date", F.lit(run).alias("run")
        )
    counts = [
        F.count_if(F.col("run") == run).alias(f"rows_after_run_{run}")
        for run in snapshots
    ]
    return (
        reduce(DataFrame.union, snapshots.values())
        .groupBy("submitted_date")
        .agg(*counts)
    )


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, replay it in full, and return deduplicated silver claims with their bronze row counts."""
    messages = Dataset(spark, data_dir).messages
    lake = Lake.fresh(spark)
    topic = FolderTopic(lake.path("topic"))
    for _ in range(2):
        topic.send(messages)
        _ingest(topic.read_stream(spark), lake)
    return clean_claims(lake.streamed.read(), [*schemas.SILVER.names, "bronze_rows"])


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize silver from the stored claims, upsert the stream into it and return the table."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    incremental.initialize_silver(lake, dataset.claims)
    start_silver_upsert(
        dataset.message_stream, lake, lake.checkpoint("silver"), UNTIL_DRAINED
    ).awaitTermination()
    return incremental.read_silver(lake)


def stream_daily_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily billing and spike flags from streamed claims only."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    start_daily_billing(
        dataset.message_stream, lake, lake.checkpoint("billing"), UNTIL_DRAINED
    ).awaitTermination()
    return lake.streamed_daily.read().select(schemas.DAILY_BILLING.names)


def stream_overpriced_claim_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated alerts for streamed claims billed above their procedure's maximum price."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    table = lake.price_alerts
    checkpoint = lake.checkpoint("alerts")
    start_price_alerts(
        dataset.message_stream, dataset.catalog, table, checkpoint, UNTIL_DRAINED
    ).awaitTermination()
    return table.read()


def stream_repeat_billing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed claims that rebill a service under a new claim id within a day."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    table = lake.repeat_alerts
    checkpoint = lake.checkpoint("repeats")
    start_repeat_alerts(
        dataset.message_stream, table, checkpoint, UNTIL_DRAINED
    ).awaitTermination()
    return table.read()


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total, malformed, undated, late and future-dated messages."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    start_monitor(
        dataset.message_stream,
        lake.stream_hours,
        lake.checkpoint("monitor"),
        UNTIL_DRAINED,
    ).awaitTermination()
    return lake.stream_hours.read()


def stream_serving_autoload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files as a stream and return the load log, with each file's line counts by outcome."""
    lake = Lake.fresh(spark)
    inbox = Dataset(spark, data_dir).export_files(lake.path("inbox"))
    start_autoload(
        inbox, lake, lake.checkpoint("autoload"), UNTIL_DRAINED
    ).awaitTermination()
    return aggregate_load_log_by_file(lake.load_log.read())


def _ingest(messages: DataFrame, lake: Lake) -> None:
    start_bronze_ingest(
        messages, lake.streamed, lake.checkpoint("bronze"), UNTIL_DRAINED
    ).awaitTermination()
