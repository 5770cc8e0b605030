"""Tests for the daily job's data quality gates and recovery from interrupted runs."""

import logging

import pytest

from claimtide.plans import daily, lakehouse, serving
from claimtide.runtime.folders import Folder
from tests.helpers import Stop, claim, make_df, local_path, rows, stop_at

CLAIMS = [
    claim("a", 10.0, "2026-01-01"),
    claim("b", 45.0, "2026-01-02"),
    claim("c", 5.0, "2026-01-02", provider=" "),
]
UNDATED_CLAIM = claim("d", 1000.0, "soon")


def get_statuses(results):
    return [result.status for result in results]


def count_replacements(*tables):
    folders = [local_path(table.path) for table in tables]
    return [
        len(list(folder.parent.glob(f"_{folder.name}/replaced/*")))
        for folder in folders
    ]


def test_undated_claims_are_quarantined_and_excluded_from_baselines(spark, lake):
    results = daily.run_daily(lake, make_df(spark, [*CLAIMS, UNDATED_CLAIM]))
    assert get_statuses(results) == ["success"] * 7
    assert [result.failures for result in results] == [
        None,
        0,
        None,
        None,
        None,
        0,
        None,
    ]
    assert rows(lake.undated_claims.read(), "claim_id") == [("d",)]
    assert rows(lake.spikes.read(), "provider_id", "spike_ratio") == [("p1", 4.5)]
    assert rows(lake.series.read(), "point_no", "avg_billed_amount") == [
        (1, 10),
        (2, 45),
    ]


def test_failed_quality_gate_preserves_previous_export_and_mart(spark, lake, caplog):
    assert (
        get_statuses(daily.run_daily(lake, make_df(spark, CLAIMS), strict=True))
        == ["success"] * 7
    )
    with caplog.at_level(logging.ERROR):
        results = daily.run_daily(
            lake, make_df(spark, [*CLAIMS, UNDATED_CLAIM]), strict=True
        )
    assert get_statuses(results) == ["success", "failed"] + ["skipped"] * 5
    assert "ALERT: stage test_lakehouse" in caplog.text
    tables = (
        lake.providers,
        lake.daily,
        lake.export,
        lake.serving,
        lake.mart,
        lake.series,
    )
    assert count_replacements(*tables) == [1, 1, 0, 0, 0, 0]


def test_run_resumed_at_each_stage_matches_uninterrupted_run(spark, lake, monkeypatch):
    bronze = make_df(spark, CLAIMS)
    for stage in (
        "build_lakehouse",
        "export_gold",
        "load_serving",
        "build_serving",
        "dashboard",
    ):
        # Interrupt the stage after it writes its output but before it writes its completion marker.
        interrupt = stop_at(
            monkeypatch,
            Folder,
            "create_text",
            when=lambda _, name, text, stage=stage: name == stage,
        )
        with interrupt, pytest.raises(Stop):
            daily.run_daily(lake, bronze)
    assert get_statuses(daily.run_daily(lake, bronze)) == ["success"] * 7
    assert (
        count_replacements(lake.daily, lake.export, lake.serving, lake.mart) == [1] * 4
    )
    assert rows(lake.mart.read(), "avg_billed_amount", "spike_ratio") == [
        (10, None),
        (45, 4.5),
    ]


def test_resumed_run_does_not_export_unvalidated_gold(spark, lake, monkeypatch):
    with stop_at(monkeypatch, serving, "export_gold"), pytest.raises(Stop):
        daily.run_daily(lake, make_df(spark, CLAIMS))
    lakehouse.build_gold(lake, make_df(spark, [*CLAIMS, UNDATED_CLAIM]))
    assert get_statuses(daily.run_daily(lake, make_df(spark, CLAIMS)))[:3] == [
        "success",
        "failed",
        "skipped",
    ]
    assert not lake.export.exists()


def test_same_day_rerun_processes_new_claims(spark, lake):
    for claims in (CLAIMS[:1], CLAIMS):
        daily.run_daily(lake, make_df(spark, claims))
    assert rows(lake.mart.read(), "avg_billed_amount") == [(10,), (45,)]


def test_resumed_load_appends_export_exactly_once(spark, lake, monkeypatch):
    interrupt = stop_at(
        monkeypatch,
        Folder,
        "create_text",
        when=lambda _, name, text: name == "load_serving",
    )
    with interrupt, pytest.raises(Stop):
        daily.run_daily(lake, make_df(spark, CLAIMS), keep_loaded=True)
    daily.run_daily(lake, make_df(spark, CLAIMS), keep_loaded=True)
    assert lake.mart.read().count() == 2


def test_claim_is_quarantined_only_if_latest_record_is_undated(spark, lake):
    older_records = [
        claim("d", 1.0, "2026-01-01"),
        claim("d", 2.0, "later"),
        claim("a", 3.0, "02/01/2026"),
    ]
    lakehouse.build_gold(
        lake,
        make_df(spark, [*CLAIMS, *older_records, UNDATED_CLAIM]),
        set_aside_undated=True,
    )
    assert rows(
        lake.undated_claims.read(), "claim_id", "billed_amount", "procedure_desc"
    ) == [("d", 1000, "Visit")]
