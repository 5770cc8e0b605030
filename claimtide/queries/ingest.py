"""Queries for ingesting claim files and topic messages into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators import bronze, deliveries, reconciliation
from claimtide.operators.silver import PRICING_COLUMNS, clean_claims
from claimtide.plans import ingest
from claimtide.sources.datasets import Dataset
from claimtide.sources.lake import Lake
from claimtide.sources.synthetic import generate_claims_like
from claimtide.sources.tables import Table
from claimtide.sources.topics import FolderTopic
from claimtide.streaming.batches import UNTIL_DRAINED
from claimtide.streaming.claims import start_bronze_ingest


def bronze_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing files and return the bronze table, with one raw row per non-blank line."""
    lake = Lake.fresh(spark)
    ingest.ingest_files(
        Dataset(spark, data_dir).landing_dump(lake.path("landing")), lake.bronze
    )
    return lake.bronze.read()


def bronze_schema_enforcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landing files were accepted into bronze, and the fields with schema drift in rejected files."""
    lake = Lake.fresh(spark)
    return ingest.ingest_conforming_files(
        Dataset(spark, data_dir).landing_files(lake.path("landing")), lake.bronze
    )


def claim_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landing files to a topic and return its messages, with keys and values cast to strings."""
    lake = Lake.fresh(spark)
    topic = FolderTopic(lake.path("topic"))
    ingest.publish_files(
        spark, Dataset(spark, data_dir).landing_files(lake.path("landing")), topic
    )
    messages = spark.read.schema(
        schemas.columns(schemas.LINE_ID, schemas.MESSAGE)
    ).parquet(topic.path)
    string_columns = [F.col(name).cast("string") for name in ("msg_key", "msg_value")]
    return messages.select("file_name", "line_no", *string_columns, "partition_no")


def bronze_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batch files and verified stream output into one bronze table, tagging each row with its ``ingest_path``."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    combined_table = Table(
        spark, lake.path("bronze/all_paths"), schemas.TRACED_BRONZE, "submitted_date"
    )
    stream_table = Table(spark, lake.path("bronze/streamed"), schemas.BRONZE)
    stream = start_bronze_ingest(
        data.message_stream, stream_table, lake.checkpoint("bronze"), UNTIL_DRAINED
    )
    ingest.ingest_files(
        data.landing_dump(lake.path("landing")), combined_table, ingest_path="batch"
    )
    stream.awaitTermination()
    ingest.append_verified(
        stream_table, data.messages.count(), combined_table, ingest_path="stream"
    )
    return combined_table.read()


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile batch and stream by claim id, reporting presence in each source and whether the versions match."""
    data = Dataset(spark, data_dir)
    batch_df = bronze.rows_from_lines(data.landing_lines)
    stream_df = bronze.rows_from_messages(data.messages)
    return reconciliation.reconcile_paths(batch_df, stream_df)


def message_key_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's load and how many of its keys also appear in other partitions."""
    return reconciliation.audit_key_routing(Dataset(spark, data_dir).messages)


def claim_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days from claim date to first arrival on the topic, with cumulative shares."""
    return deliveries.compute_arrival_lag(
        bronze.rows_from_messages(Dataset(spark, data_dir).messages, "received_at")
    )


def synthetic_claims(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Generate synthetic raw claims matching real volumes per provider, procedure and day; inject labelled fraud."""
    data = Dataset(spark, data_dir)
    return generate_claims_like(
        clean_claims(data.claims, PRICING_COLUMNS), data.catalog, secret
    )
