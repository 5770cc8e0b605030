"""Check that physical plans scale to large datasets."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators import bronze, gold, increments, joins, serving, silver
from claimtide.operators.joins import lookup_join
from claimtide.plans import incremental
from claimtide.plans.corrections import apply_corrections
from claimtide.plans.lakehouse import compute_billing_totals
from claimtide.queries import fraud, history, lakehouse, layout, pricing, quality
from claimtide.runtime.scans import iter_plan_nodes
from claimtide.sources.datasets import Dataset
from tests.helpers import (
    claim,
    query_expected_rows,
    get_final_plan,
    make_df,
    rows,
    settings,
)

# Simulate terabyte scale on a few megabytes: disable automatic broadcasts and lower the partition size thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_daily_billing_prunes_columns_and_uses_partial_aggregation(spark, sample_dir):
    plan = get_final_plan(
        gold.build_daily_billing_from_bronze(Dataset(spark, sample_dir).claims)
    )
    assert (
        "struct<claim_id:string,provider_id:string,billed_amount:double,submitted_at:string>"
        in plan
    )
    assert plan.count("Exchange hashpartitioning") == 3
    assert "partial_max(struct" in plan and "partial_sum(billed_amount" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [fraud.spike_day_claims, lakehouse.daily_billing_with_provider]
)
def test_silver_exchange_is_reused_by_both_consumers(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_daily_and_provider_totals_share_one_claims_aggregation(spark, sample_dir):
    assert (
        get_final_plan(lakehouse.daily_billing_with_provider(spark, sample_dir)).count(
            "partial_sum(billed_amount"
        )
        == 1
    )


def test_provider_dimension_is_broadcast_only_when_small(spark, sample_dir):
    assert "BroadcastHashJoin" in get_final_plan(
        lakehouse.daily_billing_with_provider(spark, sample_dir)
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "Broadcast" not in get_final_plan(
            lakehouse.daily_billing_with_provider(spark, sample_dir)
        )


def test_catalog_lookup_adds_no_shuffle(spark, sample_dir):
    assert (
        get_final_plan(pricing.claims_over_procedure_max(spark, sample_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_ground_truth_filter_is_pushed_down(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        assert "GreaterThan(billed_amount,1500.0)" in get_final_plan(
            fraud.fraud_truth_providers(spark, sample_dir)
        )


def test_date_range_prunes_partitions(spark, awkward_dir):
    plan = get_final_plan(layout.bronze_date_range_scan(spark, awkward_dir))
    assert re.search(
        r"PartitionFilters: \[[^\]]*submitted_date#\d+ >= 2026-03-01", plan
    )


@pytest.mark.parametrize("parse", [bronze.rows_from_lines, serving.classify_lines])
def test_line_is_parsed_once_when_filtering_on_multiple_fields(
    spark, sample_dir, parse
):
    parsed_df = parse(Dataset(spark, sample_dir).landing_lines).dropna()
    assert (
        len(
            re.findall(
                r"from_json|from_csv",
                parsed_df._jdf.queryExecution().optimizedPlan().toString(),
            )
        )
        == 1
    )


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    node_metrics = [node.metrics() for node in iter_plan_nodes(df)]
    metric_name = "shuffleRecordsWritten"
    return sum(
        metrics.apply(metric_name).value()
        for metrics in node_metrics
        if metrics.contains(metric_name)
    )


def test_merge_shuffles_increment_but_not_target_tables(spark, sample_dir, lake):
    claims_df = Dataset(spark, sample_dir).claims
    incremental.initialize_missing_tables(lake, claims_df)
    (existing_row,) = rows(
        silver.clean_claims(claims_df).limit(1), "claim_id", "provider_id"
    )
    increment_df = make_df(
        spark,
        [
            claim(existing_row[0], at="2027-01-01", provider=existing_row[1]),
            claim("new"),
        ],
    )
    incoming_df = increments.build_silver_state(increment_df)
    table = lake.merged_silver
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            0
            < count_shuffled_rows(
                increments.select_rows_to_upsert(
                    table.states(among=incoming_df), incoming_df
                )
            )
            < 10
        )
        incremental.merge_into_silver(lake, increment_df)
        assert (
            count_shuffled_rows(table.changes(after=0))
            == count_shuffled_rows(table.read())
            == 0
        )
        assert count_shuffled_rows(lake.merged_daily.read(among=increment_df)) < 10


def test_separating_undated_claims_does_not_shuffle_procedure_desc(spark, sample_dir):
    assert "procedure_desc" not in get_final_plan(
        compute_billing_totals(Dataset(spark, sample_dir).claims, undated_apart=True)
    )


def test_top_ten_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_final_plan(
        quality.duplicate_claims_top10(spark, sample_dir)
    )


def test_lookup_join_splits_skewed_key_unlike_plain_join(spark):
    join_key = (
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    )
    facts_df = spark.range(90_000, numPartitions=8).select(
        join_key, F.md5(F.hex("id")).alias("payload")
    )
    counts_df = facts_df.groupBy("key").count()
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(lookup_join(facts_df, counts_df, "key"))
        assert "skew=true" not in get_final_plan(facts_df.join(counts_df, "key"))


@pytest.fixture
def hot_bronze(spark, lake):
    """Return a bronze table containing 40,000 identical rows."""
    duplicates_df = (
        make_df(spark, [claim()])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40_000))))
        .drop("copy")
    )
    lake.bronze.append(bronze.with_submitted_date(duplicates_df))
    return lake.bronze


def count_rows_per_partition(spark, df):
    """Count rows per non-empty partition, using 200 shuffle partitions with automatic broadcasts and AQE disabled."""
    with settings(
        spark,
        LARGE_SCALE_CONF
        | {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        return [count for _, count in rows(df.groupBy(F.spark_partition_id()).count())]


def test_each_corrected_bronze_version_is_read_with_one_pruned_scan(
    spark, hot_bronze, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, LARGE_SCALE_CONF):
        apply_corrections(
            hot_bronze,
            make_df(spark, [(1, "c1", 5.0, datetime(2026, 4, 1))], schemas.CORRECTION),
        )
        for df in (
            hot_bronze.read(),
            hot_bronze.read(0),
            hot_bronze.amount_changes(0, 1),
        ):
            assert not re.search("Exchange|Join", get_final_plan(df))
    assert "PartitionFilters: [isnull(submitted_date" in get_final_plan(
        hot_bronze.read(1).filter("submitted_date is null")
    )


def test_skew_aware_join_splits_hot_claim_in_proportion_to_row_count(
    spark, hot_bronze, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_ROWS", 1000)
    keys_df = make_df(spark, [claim()]).select("claim_id")
    joined_df = joins.skew_aware_join(
        hot_bronze.read_traced(),
        keys_df,
        "claim_id",
        at_most=1,
        position=F.col("row_index"),
    )
    partition_sizes = count_rows_per_partition(spark, joined_df)
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 1000


def test_duplicate_claims_are_rejected_without_partition_skew(spark, hot_bronze):
    partition_sizes = count_rows_per_partition(
        spark, silver.find_rejected_rows(hot_bronze.read_traced(), hot_rows=1000)
    )
    assert sum(partition_sizes) == 39_999 and max(partition_sizes) < 1000


@pytest.mark.parametrize(
    "name", ["bronze_commit_history", "bronze_version_diff", "correction_flag_impact"]
)
def test_corrections_match_sql_when_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, LARGE_SCALE_CONF):
        assert rows(getattr(history, name)(spark, awkward_dir)) == query_expected_rows(
            awkward_dir, name
        )
