"""Avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, so that each is evaluated only once per row.

    Catalyst inlines a column's expression into every filter that references it, so a line would be reparsed for
    each field that a downstream step filters on. It doesn't inline through a generator, so the columns are
    produced by one that yields exactly one row.
    """
    struct_col = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(struct_col)))
