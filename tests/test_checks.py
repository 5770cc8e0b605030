"""Tests for each data quality check on valid and invalid rows."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators import checks
from claimtide.plans import gates
from tests.helpers import make_df, rows

SCHEMA = schemas.columns(name=schemas.TEXT, amount=schemas.REAL)


@pytest.fixture
def suite(spark):
    return [
        checks.NotNull("name"),
        checks.Unique("name"),
        checks.AcceptedValues("name", ["a", "b"]),
        checks.Relationship(
            "name",
            parent=make_df(spark, [("a", 0), ("a", 0), ("b", 0), (None, 0)], SCHEMA),
        ),
        checks.AcceptedRange(
            "amount", minimum=0, inclusive=False, where="name is not null"
        ),
    ]


@pytest.mark.parametrize("records", [[], [("a", 0.004), ("b", None)]])
def test_valid_rows_pass_all_checks(spark, suite, records):
    report = checks.run_checks(make_df(spark, records, SCHEMA), suite)
    assert (
        rows(report, "rows_checked", "failures", "status")
        == [(len(records), 0, "pass")] * 5
    )
    gates.require_passed(report)


def test_reports_failure_count_per_check(spark, suite):
    records = [
        ("x", 0.0),
        ("x", -1.0),
        ("x", float("nan")),
        ("A", 1.0),
        (None, -1.0),
        (None, None),
        ("a", 1.0),
    ]
    report = checks.run_checks(make_df(spark, records, SCHEMA), suite)
    assert rows(report, "check_name", "rows_checked", "failures") == [
        ("accepted_range", 5, 2),
        ("accepted_values", 7, 2),
        ("not_null", 7, 2),
        ("relationships", 7, 4),
        ("unique", 7, 1),
    ]
    with pytest.raises(gates.ChecksFailed, match="relationships on name: 4"):
        gates.require_passed(report)


def test_freshness_thresholds_are_inclusive(spark):
    latest_ts = datetime(2026, 1, 10, tzinfo=UTC)
    source_df = make_df(
        spark, [(latest_ts,), (None,)], schemas.columns(at=schemas.TIMESTAMP)
    )
    check_times = [
        latest_ts + timedelta(hours=hours) for hours in (-1, 24, 24.5, 48, 48.5)
    ]
    results = rows(
        gates.BRONZE_FRESHNESS.grade(source_df, F.col("at"), check_times),
        "age_hours",
        "status",
    )
    assert results == [
        (-1, "pass"),
        (24, "pass"),
        (24.5, "warn"),
        (48, "warn"),
        (48.5, "error"),
    ]
    assert rows(
        gates.BRONZE_FRESHNESS.grade(source_df.limit(0), F.col("at"), check_times[:1]),
        "status",
    ) == [("error",)]
