"""The keyed claim topic, backed by Kafka or by a folder of Parquet files that emulates it.

Both implementations read and write the columns of ``schemas.MESSAGE``, so jobs can use them interchangeably.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import schemas

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. A backlog is read in micro-batches of at most ``batch_bytes``."""

    path: str
    batch_bytes: int = 64 * 1024**3

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        reader = spark.readStream.schema(schemas.MESSAGE).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        return reader.parquet(self.path)

    def send(self, messages_df: DataFrame) -> None:
        """Append messages to the topic, including any extra columns."""
        messages_df.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    batch_messages: int = 200_000_000

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        records_df = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .options(subscribe=self.name, startingOffsets="earliest")
            .option("maxOffsetsPerTrigger", self.batch_messages)
            .load()
        )
        return records_df.select(
            "key", "value", "partition", "offset", "timestamp"
        ).toDF(*schemas.MESSAGE.names)

    def send(self, messages_df: DataFrame) -> None:
        """Produce messages from the executors. Kafka assigns them to topic partitions by key."""
        records_df = messages_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        writer = records_df.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.option("topic", self.name).save()


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, or a folder topic for any other address."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address!r}")
    return KafkaTopic(servers, name)
