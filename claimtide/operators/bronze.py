"""Parse file lines and topic messages into bronze rows, and convert file lines to messages.

Bronze preserves the source data: nothing is trimmed, filtered or deduplicated, and unparseable records
produce all-null rows, so the bronze row count reconciles with the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.functions import claim_json
from claimtide.functions.times import written_date

TOPIC_PARTITIONS = 6


def with_submitted_date(claims_df: DataFrame) -> DataFrame:
    """Add the bronze partition column, taken from the date prefix of ``submitted_at``."""
    return claims_df.withColumn("submitted_date", written_date(F.col("submitted_at")))


def rows_from_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse each non-blank ``line_text`` into a bronze row, appending the ``keep`` columns."""
    line = F.col("line_text")
    return _parse_claims(lines.filter(~claim_json.is_blank(line)), line, keep)


def rows_from_messages(messages_df: DataFrame, *keep: str) -> DataFrame:
    """Parse each ``msg_value`` of a batch or stream into a bronze row, appending the ``keep`` columns."""
    return _parse_claims(
        messages_df, claim_json.decode_message(F.col("msg_value")), keep
    )


def messages_from_lines(
    lines: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Convert each numbered line that is a JSON object to a message keyed by claim id.

    Messages are hash-partitioned by key, so all messages for a claim share a partition. Messages with a
    null key are hashed by file name and line number to avoid partition skew.
    """
    parsed_df = claim_json.with_parsed_json(
        lines, F.col("line_text"), claim_json.KEY_SPEC
    )
    keyed_df = parsed_df.filter(F.col("object").isNotNull()).withColumn(
        "key", claim_json.extract_claim_key(F.col("object"))
    )
    key = F.col("key")
    partition_hash = F.when(key.isNull(), F.xxhash64("file_name", "line_no")).otherwise(
        F.xxhash64(key)
    )
    return keyed_df.select(
        "file_name",
        "line_no",
        key.cast("binary").alias("msg_key"),
        F.col("line_text").cast("binary").alias("msg_value"),
        F.pmod(partition_hash, F.lit(num_partitions)).cast("int").alias("partition_no"),
    )


def validate_file_schemas(lines: DataFrame) -> DataFrame:
    """Report whether each ``file_name`` conforms to the claim schema, and list any drifted fields.

    Unknown fields and JSON type mismatches are violations. Missing fields and malformed lines are not: they
    are bad records, which silver drops, and don't indicate upstream schema drift.
    """
    line = F.col("line_text")
    field_pos = F.col("place")
    drifted_fields = F.posexplode_outer(
        claim_json.find_drifted_fields(F.col("object"))
    ).alias("place", "name")
    is_accepted = F.col("offending_lines") == 0
    # Count a line only under its first drifted field, and collect each field name once per file.
    return (
        claim_json.with_parsed_json(lines, line, claim_json.ALL_FIELDS_SPEC)
        .select(
            "file_name", claim_json.is_blank(line).alias("is_blank"), drifted_fields
        )
        .groupBy("file_name", "name")
        .agg(
            F.count_if(field_pos.isNull() & ~F.col("is_blank")).alias("fine"),
            F.count_if(field_pos == 0).alias("offending"),
        )
        .groupBy("file_name")
        .agg(
            F.sum(F.col("fine") + F.col("offending")).alias("line_count"),
            F.sum("offending").alias("offending_lines"),
            F.array_join(F.array_sort(F.collect_list("name")), ",").alias(
                "offending_fields"
            ),
        )
        .withColumn("accepted", is_accepted)
        .withColumn(
            "rows_appended", F.when(is_accepted, F.col("line_count")).otherwise(0)
        )
    )


def _parse_claims(df: DataFrame, json_text: Column, keep: tuple[str, ...]) -> DataFrame:
    claim = F.col("object")
    submitted_date = written_date(claim["submitted_at"]).alias("submitted_date")
    parsed_df = claim_json.with_parsed_json(df, json_text, claim_json.CLAIM_SPEC)
    return parsed_df.select(
        *claim_json.extract_claim_fields(claim), submitted_date, *keep
    )
