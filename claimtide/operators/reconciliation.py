"""Reconciliation checks across tiers, between batch and streaming ingestion, and of key-to-partition routing."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide import schemas


def reconcile_tiers(
    bronze: DataFrame, silver: DataFrame, providers: DataFrame, daily: DataFrame
) -> DataFrame:
    """Return row, claim and provider counts and total billed per tier. The last three must match from silver on."""

    def summarize_tier(
        tier: str, df: DataFrame, claim_count: Column, total_billed: Column
    ) -> DataFrame:
        return df.agg(
            F.lit(tier).alias("tier"),
            F.count("*").alias("row_count"),
            F.coalesce(claim_count, F.lit(0)).alias("claim_count"),
            F.count_distinct("provider_id").alias("provider_count"),
            total_billed.cast(schemas.GRAND_TOTAL).alias("total_billed"),
        )

    summaries = [
        summarize_tier("bronze", bronze, F.count_distinct("claim_id"), F.lit(None)),
        summarize_tier(
            "silver", silver, F.count_distinct("claim_id"), F.sum("billed_amount")
        ),
        summarize_tier(
            "providers", providers, F.sum("total_claims"), F.sum("total_billed")
        ),
        summarize_tier("daily", daily, F.sum("claims_count"), F.sum("total_billed")),
    ]
    return reduce(DataFrame.unionByName, summaries)


def reconcile_paths(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Return the batch and stream row counts and a reconciliation ``status`` for each claim id.

    The status is ``batch_only``, ``stream_only``, ``same`` (both paths delivered the same versions, ignoring
    duplicates) or ``different``. Aggregating a union avoids the join fan-out of heavily duplicated claims.
    """
    claim_cols = schemas.CLAIM.names
    combined = batch.select(*claim_cols, F.lit(True).alias("in_batch")).union(
        stream.select(*claim_cols, F.lit(False))
    )
    in_batch = F.col("in_batch")
    batch_rows = F.col("batch_rows")
    stream_rows = F.col("stream_rows")
    version_counts = combined.groupBy(claim_cols).agg(
        F.count_if(in_batch).alias("batch_rows"),
        F.count_if(~in_batch).alias("stream_rows"),
    )
    claims = version_counts.groupBy("claim_id").agg(
        F.sum(batch_rows).alias("batch_rows"),
        F.sum(stream_rows).alias("stream_rows"),
        F.bool_and((batch_rows > 0) & (stream_rows > 0)).alias("agree"),
    )
    status = (
        F.when(stream_rows == 0, "batch_only")
        .when(batch_rows == 0, "stream_only")
        .when(F.col("agree"), "same")
        .otherwise("different")
    )
    return (
        claims.filter(F.col("claim_id").isNotNull())
        .withColumn("status", status)
        .drop("agree")
    )


def audit_key_routing(messages: DataFrame) -> DataFrame:
    """Return message statistics per topic partition; ``split_keys`` counts keys also found in another partition.

    Ordering is only guaranteed within a partition, so messages with a split key may be consumed out of order.
    """
    key = F.col("msg_key")
    key_stats = messages.groupBy("partition_no", key).agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    with_partition_counts = key_stats.withColumn(
        "partitions", F.count("*").over(Window.partitionBy(key))
    )
    return with_partition_counts.groupBy("partition_no").agg(
        F.sum("messages").alias("message_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum(F.when(key.isNull(), F.col("messages")).otherwise(0)).alias("null_keys"),
        F.count(key).alias("distinct_keys"),
        F.count_if(key.isNotNull() & (F.col("partitions") > 1)).alias("split_keys"),
    )
