"""Claim stream monitoring: real-time alerts for overpriced claims, and hourly volume and data quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimtide.functions import claim_json
from claimtide.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    parse_time,
    utc_hour,
)
from claimtide.operators.bronze import rows_from_messages
from claimtide.operators.pricing import price_alerts
from claimtide.sources.tables import Table
from claimtide.streaming.batches import (
    DEFAULT_INTERVAL,
    start_append_stream,
    for_each_batch,
)

# A message is late or future-dated if it arrives more than this many hours after or before its ``submitted_at``.
TOLERANCE_HOURS = 24


def start_price_alerts(
    messages: DataFrame,
    catalog: DataFrame,
    table: Table,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append an alert for each overpriced submission. The state store keeps one key per alert for deduplication."""
    return start_append_stream(
        table, price_alerts(rows_from_messages(messages), catalog), checkpoint, interval
    )


def start_monitor(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Overwrite the table with :func:`hourly_counts` on each batch. State and table grow by one small row per hour."""

    def overwrite_counts(batch_df: DataFrame, batch_id: int) -> None:
        table.overwrite(batch_df.hint("rebalance"))

    return for_each_batch(
        hourly_counts(messages), overwrite_counts, checkpoint, interval, "complete"
    )


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Count total, malformed, undated, late and future-dated messages by arrival hour."""
    claim, delay = F.col("object"), F.col("delay")
    tolerance_micros = TOLERANCE_HOURS * MICROS_PER_HOUR
    return (
        claim_json.with_parsed_json(
            messages,
            claim_json.decode_message(F.col("msg_value")),
            claim_json.TIME_SPEC,
        )
        .withColumn(
            "delay", micros_between(parse_time(claim["submitted_at"]), "received_at")
        )
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(claim.isNull()).alias("malformed_count"),
            F.count_if(claim.isNotNull() & delay.isNull()).alias("undated_count"),
            F.count_if(delay > tolerance_micros).alias("late_count"),
            F.count_if(delay < -tolerance_micros).alias("future_count"),
        )
    )
