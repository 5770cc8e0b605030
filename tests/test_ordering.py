"""Check ordered window operations over sliced groups against a Python reference implementation."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators import duplicates, ordering, serving
from claimtide.operators.silver import clean_claims
from claimtide.sources.datasets import Dataset
from tests.helpers import query_expected_rows, make_df, sort_rows, rows, settings

SCHEMA = schemas.columns(group=schemas.TEXT, value=schemas.COUNT)


@pytest.fixture(scope="module")
def records():
    """Return skewed records: a hot key dominated by one duplicated row, small groups, and nulls in both columns."""
    rng = random.Random(1)
    random_records = [
        (
            rng.choice(["hot", "hot", None, "", *"abcdef"]),
            rng.choice([None, *range(50)]),
        )
        for _ in range(400)
    ]
    return random_records + [("hot", 7)] * 200


def group_sorted_records(records):
    return [
        list(group)
        for _, group in groupby(sort_rows(records), key=lambda record: record[0])
    ]


@pytest.mark.parametrize("slice_rows", [1, 10, ordering.SLICE_ROWS])
def test_running_totals_are_independent_of_slice_size(spark, records, slice_rows):
    totals = {"number": F.lit(1), "total": F.coalesce("value", F.lit(0))}
    result_df = ordering.with_running_totals(
        make_df(spark, records, SCHEMA), ["group"], ["value"], totals, slice_rows
    )
    expected = [
        (*record, row_number, total)
        for group in group_sorted_records(records)
        for row_number, (record, total) in enumerate(
            zip(group, accumulate(value or 0 for _, value in group)), 1
        )
    ]
    assert rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("slice_rows", [1, 10, ordering.SLICE_ROWS])
def test_previous_row_is_found_across_slice_boundaries(spark, records, slice_rows):
    result_df = ordering.with_previous_row(
        make_df(spark, records, SCHEMA), ["group"], ["value"], slice_rows
    )
    expected = [
        (*record, previous is not None, previous and previous[1])
        for group in group_sorted_records(records)
        for record, previous in zip(group, [None, *group])
    ]
    assert rows(
        result_df, "group", "value", F.col("previous").isNotNull(), "previous.value"
    ) == sort_rows(expected)


def test_hot_key_with_identical_rows_is_spread_across_partitions(spark):
    duplicates_df = spark.range(400_000).select(
        F.lit("hot").alias("group"), F.lit(7).alias("value")
    )
    numbered_df = ordering.with_running_totals(
        duplicates_df, ["group"], ["value"], {"number": F.lit(1)}, slice_rows=5_000
    )
    # Identical rows compress so well that AQE would coalesce the partitions at this data size.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_stats = rows(
            numbered_df.groupBy(F.spark_partition_id()).agg(
                F.count("number"), F.sum("number")
            )
        )
    assert max(count for _, count, _ in partition_stats) < 150_000
    assert sum(total for _, _, total in partition_stats) == sum(range(400_001))


def test_slice_boundaries_are_constant_folded(spark, records):
    result_df = ordering.with_previous_row(
        make_df(spark, records, SCHEMA), ["group"], ["value"], slice_rows=10
    )
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert "aggregate(" in plan and "from_json" not in plan


def test_repeat_billing_matches_sql_with_small_slices(spark, awkward_dir):
    repeats_df = duplicates.detect_repeat_billing(
        clean_claims(Dataset(spark, awkward_dir).claims), slice_rows=2
    )
    assert (
        rows(repeats_df)
        == query_expected_rows(awkward_dir, "repeat_billing_claims")
        != []
    )


def test_provider_series_matches_sql_with_small_slices(spark, awkward_dir):
    loaded_df = serving.select_loaded_rows(
        serving.classify_lines(Dataset(spark, awkward_dir).export_lines)
    )
    series_df = serving.build_provider_series(
        serving.stage_serving_rows(loaded_df), slice_rows=3
    )
    assert rows(series_df) == query_expected_rows(
        awkward_dir, "dashboard_provider_series"
    )
