"""Tests for the shuffle and write costs of bronze loads and silver view aggregations. All claims are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from claimtide import schemas
from claimtide.operators.bronze import with_submitted_date
from claimtide.plans import incremental
from claimtide.plans.corrections import apply_corrections
from claimtide.plans.views import create_persistent_views
from claimtide.sources.bronze_table import MIN_FILE_ROWS
from claimtide.sources.lake import Lake
from tests.helpers import claim, get_final_plan, make_df, local_path, rows


def get_compression_codecs(table):
    file_metadata = (
        pq.read_metadata(local_path(path)) for path, _ in rows(table.files())
    )
    return {metadata.row_group(0).column(0).compression for metadata in file_metadata}


@pytest.mark.parametrize(("per_task", "files"), [(MIN_FILE_ROWS, 3), (10, 1)])
def test_load_repartitions_by_date_only_to_avoid_small_files(
    spark, lake, per_task, files
):
    claims = (
        spark.range(3 * per_task, numPartitions=3)
        .crossJoin(make_df(spark, [claim()]).hint("broadcast"))
        .drop("id")
    )
    assert lake.bronze.overwrite(with_submitted_date(claims)) == 3 * per_task
    assert lake.bronze.table.files().count() == files


def test_catalog_bronze_uses_zstd_and_aggregation_prunes_description_column(spark):
    claims = with_submitted_date(
        make_df(spark, [claim(), claim(desc="Other"), claim("c2", 5.0)])
    )
    with Lake.fresh_in_catalog(spark) as lake:
        lake.bronze.overwrite(claims)
        lake.bronze.append(claims)
        create_persistent_views(lake)
        total_df = spark.table(lake.catalog_name("silver_claims")).selectExpr(
            "sum(billed_amount)"
        )
        assert rows(total_df) == [(105,)] and "procedure_desc" not in get_final_plan(
            total_df
        )
        assert get_compression_codecs(lake.bronze.table) == {"ZSTD"}


def test_bronze_and_downstream_tables_use_zstd_after_correction(spark, lake):
    claims = make_df(spark, [claim(), claim("c2")])
    lake.bronze.overwrite(with_submitted_date(claims))
    incremental.initialize_missing_tables(lake, claims)
    apply_corrections(
        lake.bronze,
        make_df(spark, [(1, "c1", 5.0, datetime(2026, 4, 1))], schemas.CORRECTION),
    )
    assert (
        incremental.propagate_corrections(lake),
        incremental.refresh_daily(lake),
    ) == (1, 1)
    assert rows(lake.merged_daily.read(), "total_billed") == [(105,)]
    assert (
        get_compression_codecs(lake.bronze.table)
        == get_compression_codecs(lake.merged_silver)
        == get_compression_codecs(lake.merged_daily)
        == {"ZSTD"}
    )
