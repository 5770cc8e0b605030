"""Tests for queries and jobs that use tables in the Spark session catalog."""

import json

import pytest
from pyspark.errors import AnalysisException

from claimtide.cli import main
from claimtide.operators.bronze import with_submitted_date
from claimtide.plans.views import create_persistent_views
from claimtide.queries.catalog import discover_queries
from claimtide.sources.catalog_tables import get_table_location
from claimtide.sources.datasets import Dataset
from claimtide.sources.lake import Lake
from tests.awkward_data import SCHEMAS
from tests.helpers import claim, query_expected_rows, rows


@pytest.fixture(scope="module")
def database(spark, awkward_dir, tmp_path_factory):
    """Register the edge-case tables in a new database and return its catalog URI."""
    spark.sql(
        f"create database insurer location '{tmp_path_factory.mktemp('database')}'"
    )
    for table in SCHEMAS:
        spark.catalog.createTable(f"insurer.{table}", f"{awkward_dir}/{table}.parquet")
    return "catalog:insurer"


@pytest.mark.parametrize(
    "name",
    [
        "provider_daily_billing",
        "silver_rejected_rows",
        "bronze_commit_history",
        "stream_ingest_monitor",
    ],
)
def test_catalog_and_directory_sources_give_same_results(
    spark, database, awkward_dir, name
):
    assert rows(discover_queries()[name](spark, database)) == query_expected_rows(
        awkward_dir, name
    )


def test_query_creates_output_table_and_refuses_to_overwrite(
    spark, database, awkward_dir
):
    args = ["query", "dim_providers", database, "--output", f"{database}.providers"]
    assert main(args, spark) == 0
    assert rows(spark.table("insurer.providers")) == query_expected_rows(
        awkward_dir, "dim_providers"
    )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        main(args, spark)


def test_persistent_silver_view_matches_expected_silver_claims(spark, data_dir):
    with Lake.fresh_in_catalog(spark) as lake:
        create_persistent_views(lake)
        lake.bronze.append(with_submitted_date(Dataset(spark, data_dir).claims))
        assert rows(
            spark.newSession().table(lake.catalog_name("silver_claims"))
        ) == query_expected_rows(data_dir, "silver_claims")


def test_jobs_respect_table_name_overrides(spark, tmp_path):
    lake_args = [
        "catalog:marts",
        "--name",
        "claims_submitted=raw.claims",
        "--name",
        "fraud_signal_mart=served.signals",
    ]
    for day in ("2026-01-01", "2026-01-02"):
        (tmp_path / day).write_text(json.dumps(claim(day, at=day)))
        assert [
            main(["ingest", *lake_args, str(tmp_path / day)], spark),
            main(["daily", *lake_args], spark),
        ] == [0, 0]
    new_session = spark.newSession()
    for name in ("raw.claims", "marts.provider_daily_billing", "served.signals"):
        assert (
            new_session.table(name).count()
            == new_session.read.parquet(get_table_location(new_session, name)).count()
            == 2
        )
    assert (
        new_session.table("marts.silver_claims").count()
        == new_session.table("marts.staged_daily_billing").count()
        == 2
    )
    assert main(["backlog", *lake_args], spark) == 0


def test_new_session_sees_only_current_rows_of_merged_tables(spark, tmp_path):
    def make_batch(submitted_at, **amounts):
        return [
            claim(claim_id, at=submitted_at) | {"billed_amount": amount}
            for claim_id, amount in amounts.items()
        ]

    batches = [
        make_batch("2026-01-02", kept=1.0, revised=2.0, voided=3.0),
        make_batch("2026-01-03", revised=20.0, voided=0.0),
        make_batch("2026-01-01", kept=100.0, late=4.0),
    ]
    with Lake.fresh_in_catalog(spark) as lake:
        catalog_uri = f"catalog:{lake.database}"
        for batch_id, claims in enumerate(batches):
            (tmp_path / str(batch_id)).write_text("\n".join(map(json.dumps, claims)))
            assert (
                main(["merge", catalog_uri, str(tmp_path / str(batch_id))], spark) == 0
            )

        def read_current_rows():
            silver_df, daily_df = map(
                spark.newSession().table,
                (lake.merged_silver.view, lake.merged_daily.view),
            )
            return rows(silver_df, "claim_id", "billed_amount"), rows(
                daily_df, "total_billed"
            )

        expected = [("kept", 1), ("late", 4), ("revised", 20)], [(1,), (4,), (20,)]
        assert read_current_rows() == expected
        assert (
            main(["compact", catalog_uri], spark) == 0
            and read_current_rows() == expected
        )


def test_builds_gold_from_externally_maintained_bronze_table(
    spark, database, awkward_dir
):
    assert (
        main(
            [
                "build",
                "catalog:adopted",
                "--name",
                "claims_submitted=insurer.claims_submitted",
            ],
            spark,
        )
        == 0
    )
    assert rows(spark.table("adopted.dim_providers")) == query_expected_rows(
        awkward_dir, "dim_providers"
    )
