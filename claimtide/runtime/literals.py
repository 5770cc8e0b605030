"""Helpers for building small DataFrames from driver-side data, such as a job's report."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Embed ``rows`` as a literal in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    values = F.from_json(F.lit(json.dumps(rows, default=str)), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(values))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return create_literal_df(spark, [], schema).limit(0)
