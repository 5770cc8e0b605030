"""Row-level change data capture (CDC) between two snapshots of a keyed table.

A change record has the key columns and ``before`` and ``after`` structs; a null struct means the row is absent.
Keys may contain nulls and are compared with null-safe equality.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "full",
) -> DataFrame:
    """Pair each key's rows from two snapshots. With ``how="right"``, keep only the keys in ``after_df``."""
    old_df = before_df.select(*join_keys, F.struct(*before_df.columns).alias("before"))
    new_df = after_df.select(*join_keys, F.struct(*before_df.columns).alias("after"))
    coalesced_keys = [
        F.coalesce(f"_other_{name}", name).alias(name) for name in join_keys
    ]
    return _join_on_keys(old_df, new_df, join_keys, how).select(
        *coalesced_keys, "before", "after"
    )


def drop_noop_changes(changes_df: DataFrame) -> DataFrame:
    """Drop changes whose ``before`` and ``after`` are equal."""
    return changes_df.filter(~F.col("before").eqNullSafe(F.col("after")))


def build_change_report(changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per change that affects ``columns``, with its ``change_type``.

    Inserts and updates report the ``after`` values; deletes report the ``before`` values.
    """
    before, after = F.col("before"), F.col("after")

    def project(row: Column) -> Column:
        return F.when(
            row.isNotNull(), F.struct(*[row[name].alias(name) for name in columns])
        )

    projected_df = drop_noop_changes(
        changes_df.select(
            project(before).alias("before"), project(after).alias("after")
        )
    )
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    row = F.coalesce(after, before)
    return projected_df.select(
        *[row[name].alias(name) for name in columns], change_type.alias("change_type")
    )


def _join_on_keys(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    renamed_df = right_df.withColumnsRenamed(
        {name: f"_other_{name}" for name in join_keys}
    )
    join_condition = reduce(
        operator.and_,
        (F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in join_keys),
    )
    return left_df.join(renamed_df, join_condition, how)
