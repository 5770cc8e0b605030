"""End-to-end tests for the CLI commands, from synthetic claims to the dashboard."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.cli import main
from claimtide.commands import COMMANDS
from claimtide.sources.synthetic import procedure_catalog
from tests.helpers import claim, make_df, rows


@pytest.fixture
def run(spark):
    return lambda *arguments: main([str(argument) for argument in arguments], spark)


@pytest.fixture
def landing(tmp_path):
    claims = [
        claim("a", 10.0, "2026-01-01"),
        claim("b", 2000.0, "2026-01-02", code="70450"),
        claim("c", at="soon"),
    ]
    (tmp_path / "claims.jsonl").write_text(
        "".join(json.dumps(record) + "\n" for record in claims)
    )
    return tmp_path / "claims.jsonl"


@pytest.mark.parametrize(
    "command", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert capsys.readouterr().out.startswith(f"usage: claimtide {command}")


def test_batch_pipeline_end_to_end(run, lake, tmp_path):
    catalog = lake.path("procedure_catalog.parquet")
    assert (
        run("generate", tmp_path / "landing", "--count", 500, "--catalog", catalog) == 0
    )
    assert run("ingest", lake.root, tmp_path / "landing", "--enforce-schema") == 0
    assert run("daily", lake.root, "--strict") == 0
    assert rows(lake.mart.read().agg(F.sum("claims_count"))) == [(500,)]
    assert lake.series.read().count() == lake.mart.read().count()
    assert run("query", "claims_over_procedure_max", lake.root) == 0


def test_failed_checks_and_stale_sources_set_exit_code(run, lake, landing):
    assert run("build", lake.root, "--source", landing) == 0
    assert run("check", lake.root, "gold") == 1
    assert run("daily", lake.root, "--strict") == 1
    assert run("daily", lake.root) == 0
    assert [run("check", lake.root, tier) for tier in ("gold", "mart")] == [0, 0]
    assert [
        run("freshness", lake.root, source, "--at", "2026-01-05")
        for source in ("bronze", "serving")
    ] == [1, 0]


@pytest.mark.parametrize(
    ("mode", "mart_rows"), [("append", 4), ("upsert", 2), ("replace-days", 2)]
)
def test_forced_reload_duplicates_rows_only_in_append_mode(
    run, lake, landing, mode, mart_rows
):
    assert [run("build", lake.root, "--source", landing), run("export", lake.root)] == [
        0,
        0,
    ]
    for _ in range(2):
        assert run("load", lake.root, lake.export.path, "--mode", mode, "--force") == 0
    assert lake.mart.read().count() == mart_rows


def test_streaming_jobs_end_to_end(spark, run, lake, landing, tmp_path):
    procedure_catalog(spark).write.parquet(str(tmp_path / "catalog"))
    assert run("publish", landing, tmp_path / "topic") == 0
    for job in ("billing", "bronze", "silver", "alerts", "repeats", "monitor"):
        assert (
            run(
                "stream",
                lake.root,
                job,
                tmp_path / "topic",
                "--catalog",
                tmp_path / "catalog",
                "--drain",
            )
            == 0
        )
    assert [
        run("merge", lake.root, landing),
        run("build", lake.root),
        run("compact", lake.root),
    ] == [0, 0, 0]
    merged_tables = (lake.merged_silver, lake.merged_daily, lake.streamed_daily)
    tables = (lake.bronze, *merged_tables, lake.price_alerts, lake.stream_hours)
    assert [table.read().count() for table in tables] == [6, 3, 3, 3, 1, 1]


def test_merge_restart_applies_corrections(spark, run, lake, landing, tmp_path):
    make_df(
        spark, [(1, "b", 20.0, datetime(2026, 2, 1))], schemas.CORRECTION
    ).write.parquet(str(tmp_path / "requests"))
    (tmp_path / "more.jsonl").write_text(json.dumps(claim("d", 7.0, "2026-01-03")))
    assert [
        run("merge", lake.root, landing),
        run("correct", lake.root, tmp_path / "requests"),
    ] == [0, 0]
    assert run("merge", lake.root, tmp_path / "more.jsonl", "--restart") == 0
    assert rows(lake.merged_daily.read(), "total_billed") == [
        (7,),
        (10,),
        (20,),
        (100,),
    ]


def test_merge_applies_correction_exactly_once(spark, run, lake, landing, tmp_path):
    make_df(
        spark, [(1, "b", 20.0, datetime(2026, 2, 1))], schemas.CORRECTION
    ).write.parquet(str(tmp_path / "requests"))
    assert [
        run("merge", lake.root, landing),
        run("correct", lake.root, tmp_path / "requests"),
    ] == [0, 0]
    assert [run("merge", lake.root) for _ in range(2)] == [0, 0]
    assert rows(lake.merged_daily.read(), "total_billed") == [(10,), (20,), (100,)]
    assert lake.merged_silver.last_merge() == lake.merged_daily.last_merge() == 2


def test_bronze_freshness_ignores_future_dated_claims(run, lake, tmp_path):
    (tmp_path / "claims.jsonl").write_text(
        "\n".join(json.dumps(claim(at=at)) for at in ("2026-01-01", "2099-01-01"))
    )
    assert run("ingest", lake.root, tmp_path / "claims.jsonl") == 0
    assert [
        run("freshness", lake.root, "bronze", "--at", at)
        for at in ("2026-01-02", "2026-01-09")
    ] == [0, 1]


def test_sql_reads_tables_by_name(spark, run, lake, landing, tmp_path):
    statement = "select count(*), sum(total_claims) from silver_claims join dim_providers using (provider_id)"
    assert run("build", lake.root, "--source", landing) == 0
    assert run("sql", lake.root, statement, "--output", tmp_path / "answer") == 0
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [(3, 9)]


def test_direct_parquet_read_returns_only_current_rows_after_rebuild(
    spark, run, lake, landing
):
    assert [run("build", lake.root, "--source", landing), run("build", lake.root)] == [
        0,
        0,
    ]
    assert spark.read.parquet(lake.path("provider_daily_billing")).count() == 3


def test_invalid_arguments_are_rejected(run, lake, tmp_path):
    assert run("as-of", lake.root) == run("backlog", lake.root) == 2
    assert run("query", "no_such_query", tmp_path) == 2


def test_bronze_correction_and_audit_commands(
    spark, run, lake, landing, tmp_path, capsys
):
    make_df(
        spark, [(1, "b", 20.0, datetime(2026, 2, 1))], schemas.CORRECTION
    ).write.parquet(str(tmp_path / "requests"))
    assert run("ingest", lake.root, landing) == 0
    as_of_time = datetime.now(UTC).isoformat()
    assert run("correct", lake.root, tmp_path / "requests") == 0
    assert (
        run("as-of", lake.root, "--time", as_of_time, "--output", tmp_path / "before")
        == 0
    )
    assert run("diff", lake.root, 0, 1, "--output", tmp_path / "diff") == 0
    assert rows(
        spark.read.parquet(str(tmp_path / "before")).filter("claim_id = 'b'"),
        "billed_amount",
    ) == [(2000,)]
    assert rows(
        spark.read.parquet(str(tmp_path / "diff")), "claim_id", "new_billed_amount"
    ) == [("b", 20)]
    assert {
        run(name, lake.root)
        for name in ("history", "detail", "duplicates", "quarantine", "cluster")
    } == {0}
    assert run("restore", lake.root, 0) == 0
    assert (
        rows(lake.bronze.read())
        == rows(lake.bronze.read(0))
        != rows(lake.clustered.read())
    )
    capsys.readouterr()
    assert run("walkthrough", lake.root, landing) == 0
    summary = json.loads(capsys.readouterr().out)
    assert (
        summary["old_billed_amount"],
        summary["new_billed_amount"],
        len(summary["log_files"]),
    ) == (10, 275, 2)


def test_builtin_query_runs_by_name(run, awkward_dir, capsys):
    assert run("query", "fraud_rule_evaluation", awkward_dir) == 0
    assert "precision_rate" in capsys.readouterr().out


def test_builtin_query_reads_corrected_bronze(spark, run, lake, landing, tmp_path):
    make_df(
        spark, [(1, "b", 0.0, datetime(2026, 2, 1))], schemas.CORRECTION
    ).write.parquet(str(tmp_path / "requests"))
    assert [
        run("ingest", lake.root, landing),
        run("correct", lake.root, tmp_path / "requests"),
    ] == [0, 0]
    for name, claim_ids in {
        "silver_claims": [("a",), ("c",)],
        "silver_rejected_rows": [("b",)],
    }.items():
        assert run("query", name, lake.root, "--output", tmp_path / name) == 0
        assert rows(spark.read.parquet(str(tmp_path / name)), "claim_id") == claim_ids
