"""Skew-resistant window operations for groups of any size.

A window function processes each group in a single task, which fails when one provider or patient has a large
share of all rows. Here, large groups are first range-partitioned into slices, using sampled rows as *boundaries*.
The window runs per slice, and the contribution of the preceding slices is added afterwards.
Results are exact for any choice of boundaries, and input without large groups uses a plain window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from claimtide.runtime.scratch import materialize

# Target number of rows per slice of a large group.
SLICE_ROWS = 100_000

# Boundaries are embedded in the query plan, so their number is capped; beyond the cap, slices grow instead.
_MAX_SLICE_BOUNDARIES = 2**15 - 1


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, Column],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each non-null expression in ``totals``.

    Rows are sorted by ``order_cols`` ascending, nulls first. Ties are broken, so summing ones gives a row number.
    """
    sliced, boundaries = _assign_slices(df, group_cols, order_cols, slice_rows)
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        *order_cols, "_row"
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_totals = sliced.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    if boundaries is not None:
        with_totals = _add_slice_offsets(with_totals, sliced, group_cols, totals)
    return with_totals.select(*df.columns, *totals)


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_cols``, or null for the first row of a group."""
    sliced, boundaries = _assign_slices(df, group_cols, order_cols, slice_rows)
    previous = F.lag(F.struct(*order_cols)).over(
        Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols, "_row")
    )
    if boundaries is not None:
        # A boundary is the last row of its slice, so it precedes the first row of the next slice.
        boundary = F.get(boundaries, F.col("_slice") - 1)
        in_group = _select_struct_fields(boundary, group_cols) == F.struct(*group_cols)
        previous = F.coalesce(
            previous,
            F.when(
                boundary.isNotNull() & in_group,
                _select_struct_fields(boundary, order_cols),
            ),
        )
    return sliced.select(*df.columns, previous.alias("previous"))


def _assign_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], slice_rows: int
) -> tuple[DataFrame, Column | None]:
    """Return ``df`` with ``_row`` and ``_slice`` added, and the sorted boundary array (None if no group is split)."""
    # Materialize to keep row ids stable across passes; they allow even identical rows to be split between slices.
    with_ids = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    sort_key = F.struct(*group_cols, *order_cols, "_row")
    hashed = with_ids.withColumn("_draw", F.shiftrightunsigned(F.xxhash64("_row"), 1))
    candidates = (
        hashed.filter(F.col("_draw") <= (2**63 - 1) // slice_rows)
        .withColumn("_in_group", F.count("*").over(Window.partitionBy(*group_cols)))
        .filter(F.col("_in_group") > 1)
    )
    group_hash = F.xxhash64(*group_cols).alias("_group")
    sampled = (
        candidates.orderBy("_draw")
        .limit(_MAX_SLICE_BOUNDARIES)
        .select(sort_key.alias("key"), group_hash)
    )
    sorted_keys = F.sort_array(F.collect_list("key"))
    count, keys_json, split_groups = sampled.agg(
        F.count("*"), F.to_json(sorted_keys), F.collect_set("_group")
    ).first()
    if count == 0:
        return with_ids.withColumn("_slice", F.lit(0)), None

    boundaries = F.from_json(
        F.lit(keys_json), ArrayType(sampled.schema["key"].dataType)
    )
    strides = F.lit([2**power for power in reversed(range(count.bit_length()))])
    slice_index = F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: F.when(
            sort_key > F.get(boundaries, acc + stride - 1), acc + stride
        ).otherwise(acc),
    )
    # The binary search is expensive, so only run it for groups that have boundaries.
    is_split = F.expr(f"_group in ({', '.join(map(str, split_groups))})")
    return (
        with_ids.select("*", group_hash).withColumn(
            "_slice", F.when(is_split, slice_index).otherwise(0)
        ),
        boundaries,
    )


def _add_slice_offsets(
    with_totals: DataFrame,
    sliced: DataFrame,
    group_cols: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_key = F.struct(*group_cols, "_slice")
    slice_totals = sliced.groupBy(*group_cols, "_slice").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    offsets = slice_totals.select(
        slice_key.alias("_place"),
        F.count("*").over(preceding_window).alias("_earlier_slices"),
        *[
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in totals
        ],
    ).filter(F.col("_earlier_slices") > 0)
    # Only groups that span a boundary have offsets, so at most _MAX_SLICE_BOUNDARIES rows are broadcast.
    joined = with_totals.withColumn("_place", slice_key).join(
        F.broadcast(offsets), "_place", "left"
    )
    return joined.withColumns(
        {
            name: F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0))
            for name in totals
        }
    )


def _select_struct_fields(struct_col: Column, field_names: Sequence[str]) -> Column:
    return F.struct(*[struct_col[name].alias(name) for name in field_names])
