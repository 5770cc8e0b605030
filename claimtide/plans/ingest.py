"""Claim ingestion: load files into bronze, publish files to a topic, and append stream output to the main table."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimtide.operators import bronze
from claimtide.operators.joins import skew_aware_join
from claimtide.runtime.scratch import materialize
from claimtide.sources.bronze_table import BronzeTable
from claimtide.sources.line_files import numbered, read_lines
from claimtide.sources.tables import Table
from claimtide.sources.topics import Topic

log = logging.getLogger(__name__)


class IncompleteStreamError(RuntimeError):
    """Raised when a stream's output row count doesn't match the message count."""


def ingest_files(source: str, table: Table | BronzeTable, **labels: str) -> int:
    """Append the JSON-lines claim files at ``source`` to a bronze table and return the number of rows.

    Rerunning appends duplicate rows, which silver deduplicates. ``labels`` supplies constant columns for
    tables that extend the bronze schema.
    """
    row_count = table.append(
        _with_labels(bronze.rows_from_lines(read_lines(table.spark, source)), labels)
    )
    log.info("Ingested %d rows from %s into %s", row_count, source, table.path)
    return row_count


def ingest_conforming_files(source: str, table: Table | BronzeTable) -> DataFrame:
    """Append only the files that match the claim schema, in one commit, and return per-file validation results."""
    lines_df = read_lines(table.spark, source)
    validation_df = materialize(bronze.validate_file_schemas(lines_df))
    rejected_files_df = validation_df.filter("not accepted").select("file_name")
    row_hash = F.xxhash64(*lines_df.columns)
    accepted_lines_df = skew_aware_join(
        lines_df,
        rejected_files_df,
        "file_name",
        "left_anti",
        at_most=rejected_files_df.count(),
        position=row_hash,
    )
    row_count = table.append(bronze.rows_from_lines(accepted_lines_df))
    log.info(
        "Ingested %d rows from the conforming files of %s into %s",
        row_count,
        source,
        table.path,
    )
    return validation_df


def publish_files(
    spark: SparkSession,
    source: str,
    topic: Topic,
    num_partitions: int = bronze.TOPIC_PARTITIONS,
) -> int:
    """Publish each JSON object in the files at ``source`` to the topic, keyed by claim id; return the message count."""
    observation = Observation()
    with numbered(read_lines(spark, source)) as lines_df:
        messages_df = bronze.messages_from_lines(lines_df, num_partitions).withColumn(
            "received_at", F.current_timestamp()
        )
        topic.send(messages_df.observe(observation, F.count("*").alias("messages")))
    message_count = observation.get["messages"]
    log.info("Sent %d messages from %s to %s", message_count, source, topic)
    return message_count


def append_verified(
    stream_table: Table, message_count: int, table: Table | BronzeTable, **labels: str
) -> int:
    """Append a stream's output to ``table`` after validating its schema and that it has ``message_count`` rows."""
    df = _with_labels(stream_table.read(), labels)
    table.require_schema(df)
    if (row_count := df.count()) != message_count:
        raise IncompleteStreamError(
            f"{stream_table.path} holds {row_count} rows for {message_count} messages"
        )
    return table.append(df)


def _with_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    return df.select("*", *[F.lit(value).alias(name) for name, value in labels.items()])
