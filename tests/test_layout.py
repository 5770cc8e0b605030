"""Tests for compaction, clustering and table detail, verified against the files on disk."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators.bronze import with_submitted_date
from claimtide.operators.layout import describe_partitions
from claimtide.plans import maintenance
from claimtide.queries import layout, sql
from claimtide.runtime.folders import Folder
from claimtide.sources.datasets import Dataset
from claimtide.sources.synthetic import PopulationConfig, generate_claims
from claimtide.sources.tables import Table
from tests.helpers import (
    Stop,
    claim,
    query_expected_rows,
    make_df,
    sort_rows,
    local_path,
    rows,
    run_sql,
    stop_at,
)


def generate_bronze_claims(spark, **config):
    return with_submitted_date(
        generate_claims(spark, PopulationConfig(**config)).drop("is_inflated")
    )


def assert_non_overlapping_ranges(provider_file_pairs):
    """Assert that the (provider ID, file) pairs span at least four files whose ID ranges share only endpoints."""
    ids_by_file = defaultdict(list)
    for provider, file in sort_rows(provider_file_pairs):
        ids_by_file[file].append(provider)
    bounds = [
        (bound,)
        for id_range in sort_rows((ids[0], ids[-1]) for ids in ids_by_file.values())
        for bound in id_range
    ]
    assert len(ids_by_file) >= 4
    assert bounds == sort_rows(bounds)


def test_table_detail_matches_files_on_disk(spark, data_dir):
    detail = rows(layout.bronze_table_detail(spark, data_dir))
    select_list = f"({sql.get_sql_statement('written_date')}), count(*), min(provider_id), max(provider_id)"
    assert [row[:4] for row in detail] == run_sql(
        data_dir, f"select {select_list} from claims_submitted group by 1"
    )[1]
    assert len({row[6] for row in detail}) == len(detail)
    for *_, count, size, folder in detail:
        files = list(local_path(folder).glob("*.parquet"))
        assert (count, size) == (len(files), sum(file.stat().st_size for file in files))


def test_compaction_preserves_rows_and_writes_one_file_per_partition(
    spark, awkward_dir
):
    table = layout.bronze_compaction(spark, awkward_dir)
    assert rows(table, *schemas.BRONZE.names) == query_expected_rows(
        awkward_dir, "bronze_batch_ingest"
    )
    dates, files = zip(*set(rows(table, "submitted_date", "data_file")))
    assert len(set(dates)) == len(set(files)) == len(files)
    assert all(local_path(file).is_file() for file in files)


def test_large_partition_compaction_writes_multiple_files_and_is_idempotent(
    spark, lake
):
    for seed in range(6):
        lake.bronze.append(
            generate_bronze_claims(spark, claims=1000, days=1, seed=seed).repartition(1)
        )
    before, target = rows(lake.bronze.read()), 200_000
    assert maintenance.compact(
        lake.bronze.table, target
    ) == maintenance.CompactionResult(files_before=6, files_after=3)
    assert all(
        target / 2 < size <= target
        for (size,) in rows(lake.bronze.table.files(), "size_bytes")
    )
    assert maintenance.compact(
        lake.bronze.table, target
    ) == maintenance.CompactionResult(files_before=3, files_after=3)
    assert (lake.bronze.latest().version_no, rows(lake.bronze.read())) == (5, before)


def test_unpartitioned_table_is_compacted_to_one_file(spark, tmp_path):
    table = Table(spark, str(tmp_path / "claims"), schemas.BRONZE)
    for seed in range(3):
        table.append(generate_bronze_claims(spark, claims=20, seed=seed).repartition(2))
    before = rows(table.read())
    assert maintenance.compact(table) == maintenance.CompactionResult(
        files_before=6, files_after=1
    )
    assert rows(table.read()) == before


@pytest.mark.parametrize("rename", [1, 3, 4])
def test_interrupted_compaction_preserves_rows(spark, tmp_path, monkeypatch, rename):
    table = Table(spark, str(tmp_path / "with space"), schemas.BRONZE, "submitted_date")
    for _ in range(2):
        table.append(generate_bronze_claims(spark, claims=50, days=2))
    before = rows(table.read())
    with stop_at(monkeypatch, Folder, "move_to", call=rename), pytest.raises(Stop):
        maintenance.compact(table)
    assert rows(table.read()) == before
    maintenance.compact(table)
    assert rows(table.read()) == before
    assert rows(
        describe_partitions(table.read_traced()).agg(
            F.sum("row_count"), F.sum("file_count")
        )
    ) == [(100, 2)]


@pytest.mark.parametrize("rename", [1, 3])
def test_interrupted_clustering_preserves_rows(spark, lake, monkeypatch, rename):
    table = lake.clustered
    table.append(generate_bronze_claims(spark, claims=50, days=2))
    before = rows(table.read())
    with stop_at(monkeypatch, Folder, "move_to", call=rename), pytest.raises(Stop):
        maintenance.cluster_by_provider(table, table)
    assert rows(table.read()) == before
    maintenance.cluster_by_provider(table, table)
    assert rows(table.read()) == before


def test_clustering_preserves_rows_and_orders_files_by_provider(spark, data_dir):
    table = layout.bronze_cluster_by_provider(spark, data_dir)
    assert rows(table, *schemas.CLAIM.names) == rows(Dataset(spark, data_dir).claims)
    assert_non_overlapping_ranges(rows(table, "provider_id", "data_file"))


def test_clustering_splits_duplicate_rows_across_files(spark, lake):
    lake.bronze.append(
        with_submitted_date(make_df(spark, [claim()] * 3000)).union(
            generate_bronze_claims(spark, claims=3000, days=2)
        )
    )
    maintenance.cluster_by_provider(lake.bronze.table, lake.clustered)
    assert_non_overlapping_ranges(
        rows(lake.clustered.read_traced(), "provider_id", "data_file")
    )
    assert (
        max(
            count
            for _, count in rows(
                lake.clustered.read_traced().groupBy("data_file").count()
            )
        )
        < 1500
    )


def test_each_layout_reduces_scan_for_its_target_query(spark, awkward_dir):
    profile = {
        (row.layout, row.query_name): row
        for row in layout.file_skipping_profile(spark, awkward_dir).collect()
    }
    assert len(profile) == 9
    for (_, query), row in profile.items():
        assert (
            0
            < row.rows_matched
            == profile["appended", query].rows_matched
            <= row.rows_read
        )
    assert profile["appended", "date_range"].rows_matched == len(
        query_expected_rows(awkward_dir, "bronze_date_range_scan")
    )
    assert (
        profile["compacted", "date_range"].files_read
        == 7
        < profile["appended", "date_range"].files_read
    )
    assert (
        profile["compacted", "unfiltered"].files_read
        < profile["appended", "unfiltered"].files_read
    )
    assert (
        profile["clustered", "provider"].files_read
        == profile["clustered", "provider"].files_total
    )
    assert (
        profile["clustered", "provider"].rows_read
        < profile["compacted", "provider"].rows_read / 2
    )


def test_clustering_parallelism_scales_with_row_count_regardless_of_compression(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(maintenance, "CLUSTERED_FILE_ROWS", 200)
    lake.clustered.append(generate_bronze_claims(spark, claims=4000, days=2))
    before = rows(lake.clustered.read())
    maintenance.cluster_by_provider(lake.clustered, lake.clustered)
    assert rows(lake.clustered.read()) == before
    assert (
        max(
            count
            for _, count in rows(
                lake.clustered.read_traced().groupBy("data_file").count()
            )
        )
        < 400
    )
