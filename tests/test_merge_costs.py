"""Shuffle costs of initializing and reading the merged tables. All claims are synthetic."""

import pytest

from claimtide.operators import silver
from claimtide.plans import incremental
from claimtide.sources import merged_table
from claimtide.sources.merged_table import MergedTable
from tests.helpers import claim, get_final_plan, make_df, rows, settings
from tests.test_plans import count_shuffled_rows

# Simulate a cluster: disable automatic broadcast joins and use more shuffle partitions than cores.
CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "211",
}


@pytest.fixture
def claims(spark):
    return make_df(spark, [claim(f"c{i}", provider=f"p{i % 500}") for i in range(2000)])


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame passed to MergedTable.stage."""
    plans, original_stage = [], MergedTable.stage

    def stage_spy(table, staged):
        plans.append(get_final_plan(staged.select("*").limit(10**6)))
        return original_stage(table, staged)

    monkeypatch.setattr(MergedTable, "stage", stage_spy)
    return plans


def test_silver_is_shuffled_once_on_init_and_not_on_merge(
    spark, lake, claims, written_plans
):
    with settings(spark, CLUSTER_CONF):
        incremental.initialize_silver(lake, claims)
        assert written_plans[0].count("Exchange hashpartitioning") == 1
        assert (
            count_shuffled_rows(
                lake.merged_silver.states(
                    among=make_df(spark, [claim("c1"), claim("c2")])
                )
            )
            < 10
        )


def test_hot_claim_is_deduplicated_before_bucketing(spark, claims):
    duplicates_df = (
        spark.range(300_000)
        .crossJoin(make_df(spark, [claim("c1", at="2026-02-01")]))
        .drop("id")
    )
    bucketed_df = silver.repartition_by_claim(claims.union(duplicates_df), 4)
    assert bucketed_df.count() == 2000
    assert rows(bucketed_df.filter("claim_id = 'c1'"), "submitted_at") == [
        ("2026-02-01",)
    ]


def test_daily_billing_init_shares_one_shuffle_for_baselines_and_bucketing(
    spark, lake, claims, written_plans
):
    with settings(spark, CLUSTER_CONF):
        incremental.initialize_missing_tables(lake, claims)
    assert written_plans[1].count("Exchange hashpartitioning") == 2
    assert rows(lake.merged_daily.read(), "claims_count") == [(4,)] * 500


def test_buckets_stay_small_as_silver_grows(spark, lake, claims, monkeypatch):
    def get_max_rows_per_file():
        return max(
            count
            for _, count in rows(
                lake.merged_silver.read_traced().groupBy("data_file").count()
            )
        )

    monkeypatch.setattr(merged_table, "BUCKET_ROWS", 50)
    incremental.initialize_silver(lake, claims.limit(1000))
    assert get_max_rows_per_file() < 85
    incremental.merge_into_silver(lake, claims)
    lake.merged_silver.drop_outdated()
    assert (
        get_max_rows_per_file() < 85 and incremental.read_silver(lake).count() == 2000
    )
