"""Tests for volume anomaly and price drift detection, using cases small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from claimtide import schemas
from claimtide.operators import drift
from claimtide.operators.silver import clean_claims
from tests.helpers import claim, make_df, rows

DATE_SCHEMA = schemas.columns(submitted_date=schemas.DATE)


def run_monday_volume_check(spark, *counts):
    """Return (row count, baseline, status) for consecutive Mondays with the given row counts."""
    dates = [
        (date(2026, 1, 5) + timedelta(weeks=week),)
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    return [
        row[1:]
        for row in rows(
            drift.detect_volume_anomalies(
                make_df(spark, [*dates, (None,)], DATE_SCHEMA)
            )
        )
    ]


def run_monthly_drift_check(spark, *monthly_amounts):
    """Return (shift, drift flag) for consecutive months of billed amounts for a procedure priced from 0 to 100."""
    claims = [
        claim(f"{month}-{i}", amount, f"2026-{month:02d}-01")
        for month, amounts in enumerate(monthly_amounts, start=1)
        for i, amount in enumerate(amounts)
    ]
    claims += [
        claim("unknown code", code="XX"),
        claim("undated", at=None),
        claim("too large", 1e12),
    ]
    catalog = make_df(spark, [("AA100", "Visit", 0.0, 100.0)], schemas.PROCEDURE)
    return [
        row[3:]
        for row in rows(
            drift.detect_price_drift(clean_claims(make_df(spark, claims)), catalog)
        )
    ]


def test_missing_and_replayed_batches_are_flagged_without_skewing_baseline(spark):
    assert run_monday_volume_check(spark, 30, 40, 30, 0, 61, 60, 30) == [
        (30, 0, "unknown"),
        (40, 0, "unknown"),
        (30, 30, "pass"),
        (0, 30, "low"),
        (61, 30, "high"),
        (60, 30, "pass"),
        (30, 60, "pass"),
    ]


def test_future_dated_outlier_does_not_flag_preceding_days_as_missing(spark):
    assert run_monday_volume_check(spark, 30, 30, 30, 0, 0, 0, 0, 1)[2:] == [
        (30, 30, "pass"),
        (1, 0, "unknown"),
    ]


def test_price_drift_requires_statistical_significance(spark):
    assert run_monthly_drift_check(spark, [20.0] * 3, [90.0] * 3) == [
        (None, False),
        (1.0, False),
    ]
    assert run_monthly_drift_check(spark, [20.0] * 30, [], [90.0] * 30) == [
        (None, False),
        (1.0, True),
    ]


def test_small_shift_in_large_sample_is_not_drift(spark):
    before = [20.0] * 5000
    after = [20.0] * 4790 + [500.0] * 210
    assert run_monthly_drift_check(spark, before, after)[1] == (
        pytest.approx(0.042),
        False,
    )
