"""File layout statistics for bronze. Input rows must include their ``data_file`` and its ``size_bytes``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe_partitions(df: DataFrame) -> DataFrame:
    """Return the row count, provider id range, file count, size and folder path of each date partition."""
    file_stats = df.groupBy("submitted_date", "data_file", "size_bytes").agg(
        F.count("*").alias("rows"),
        F.min("provider_id").alias("least"),
        F.max("provider_id").alias("greatest"),
    )
    return file_stats.groupBy("submitted_date").agg(
        F.sum("rows").alias("row_count"),
        F.min("least").alias("min_provider_id"),
        F.max("greatest").alias("max_provider_id"),
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max(F.regexp_replace("data_file", "/[^/]*$", "")).alias("folder_path"),
    )
