"""Tests for the shuffle and storage costs of loads, corrections and incremental merges. All claims are synthetic."""

import itertools
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators import corrections, joins, silver
from claimtide.operators.bronze import with_submitted_date
from claimtide.plans import incremental
from claimtide.plans.corrections import apply_corrections
from claimtide.queries.history import gold_correction_refresh
from claimtide.sources.bronze_table import MIN_FILE_ROWS
from claimtide.sources.lake import Lake
from claimtide.sources.tables import Table
from tests.helpers import claim, query_expected_rows, make_df, rows, settings
from tests.test_plans import LARGE_SCALE_CONF, count_shuffled_rows


@pytest.fixture
def too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def bronze(spark, lake):
    """Return a bronze table with 2,000 claims of two rows each and 1,000 rows with a null claim ID."""
    claim_ids = [f"c{i}" for i in range(2000)] * 2 + [None] * 1000
    lake.bronze.overwrite(
        with_submitted_date(
            make_df(spark, map(claim, claim_ids, itertools.count(10.0)))
        )
    )
    return lake.bronze


@pytest.fixture
def requests(spark):
    claim_ids = enumerate(["c1", "c2", "unknown", None])
    return make_df(
        spark,
        [(i, claim_id, 5.0, datetime(2026, 4, 1)) for i, claim_id in claim_ids],
        schemas.CORRECTION,
    )


def test_corrections_shuffle_only_affected_claims(
    bronze, requests, too_many_to_broadcast
):
    result = corrections.apply_amount_corrections(
        bronze.table.read_traced(), requests.withColumn("version", F.lit(1))
    )
    assert count_shuffled_rows(result) < 50
    assert result.count() == 5000
    assert (
        rows(result.filter("billed_amount = 5"), "claim_id")
        == [("c1",)] * 2 + [("c2",)] * 2
    )


def test_corrected_claims_lookup_does_not_shuffle_unaffected_claims(
    bronze, requests, too_many_to_broadcast
):
    apply_corrections(bronze, requests)
    corrected_df = bronze.corrected_claims(after=0)
    assert count_shuffled_rows(corrected_df) < 50
    assert (
        rows(corrected_df, "claim_id", "billed_amount")
        == [("c1", 5)] * 2 + [("c2", 5)] * 2
    )


def test_saturated_join_filter_does_not_change_results(
    spark, awkward_dir, monkeypatch, too_many_to_broadcast
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    assert rows(gold_correction_refresh(spark, awkward_dir)) == query_expected_rows(
        awkward_dir, "gold_correction_refresh"
    )


def test_large_load_coalesces_small_partitions_without_shuffle(
    spark, lake, monkeypatch
):
    shuffle_counts, original_stage = [], Table.stage

    def stage_spy(table, staged, codec):
        shuffle_counts.append(count_shuffled_rows(staged))
        return original_stage(table, staged, codec)

    monkeypatch.setattr(Table, "stage", stage_spy)
    cores = spark.sparkContext.defaultParallelism
    range_df = spark.range(cores * MIN_FILE_ROWS, numPartitions=4 * cores)
    claims = range_df.select(
        *[F.lit(value).alias(name) for name, value in claim().items()]
    )
    assert lake.bronze.overwrite(with_submitted_date(claims)) == cores * MIN_FILE_ROWS
    assert shuffle_counts == [0] and lake.bronze.table.files().count() == cores


def test_silver_stores_raw_id_only_when_padded(spark, lake):
    incremental.initialize_silver(lake, make_df(spark, [claim(patient=" m1")]))
    raw_ids = rows(
        lake.merged_silver.read(),
        "raw.provider_id",
        "raw.patient_id",
        "raw.procedure_code",
    )
    assert raw_ids == [(None, " m1", None)]


def test_merge_breaks_ties_on_raw_ids(spark):
    raw_ids = [None, "", " ", "a", " a", "a ", "b", " b"]
    ties = list(
        enumerate(itertools.product(["provider", "patient", "code"], raw_ids, raw_ids))
    )
    initial_df = make_df(
        spark,
        [
            claim(f"c{i}", desc="First", **{field: old_id})
            for i, (field, old_id, _) in ties
        ],
    )
    updates_df = make_df(
        spark,
        [
            claim(f"c{i}", desc="Later", **{field: new_id})
            for i, (field, _, new_id) in ties
        ],
    )
    expected = rows(silver.clean_claims(initial_df.union(updates_df)))
    with Lake.fresh_in_catalog(spark) as lake:
        incremental.initialize_silver(lake, initial_df)
        incremental.merge_into_silver(lake, updates_df)
        assert rows(incremental.read_silver(lake)) == expected
        assert (
            rows(spark.table(lake.merged_silver.view), *schemas.SILVER.names)
            == expected
        )
