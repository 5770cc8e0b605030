"""Test the silver cleaning rules and gold spike detection."""

from datetime import date, datetime, timedelta

import pytest

from claimtide.operators import gold, silver
from claimtide.operators.bronze import with_submitted_date
from claimtide.sources.datasets import Dataset
from tests.helpers import claim, query_expected_rows, make_df, money, rows


def collect_cleaned_claims(spark, claims, *columns):
    return rows(silver.clean_claims(make_df(spark, claims)), *columns)


def days(spark, amounts, step=1):
    """Return each day's (baseline, spike flag) for a provider that submits one claim every `step` days."""
    start_date = date(2026, 1, 1)
    claims = [
        claim(f"c{n}", amount, str(start_date + timedelta(n * step)))
        for n, amount in enumerate(amounts)
    ]
    daily_df = gold.build_daily_billing_from_bronze(make_df(spark, claims))
    return [
        row[1:]
        for row in rows(
            daily_df, "claim_date", "rolling_7day_avg_billed", "is_billing_spike"
        )
    ]


def test_deduplication_keeps_lexicographically_greatest_timestamp(spark):
    claims = [
        claim(amount=1.0, at="2026-01-01T23:00:00-05:00"),
        claim(amount=2.0, at="2026-01-02T00:00:00"),
    ]
    assert collect_cleaned_claims(
        spark, [*claims, claim(amount=3.0, at=None)], "billed_amount"
    ) == [(2,)]


@pytest.mark.parametrize(
    "voiding", [{"amount": 0.0}, {"amount": None}, {"provider": None}]
)
def test_drops_claim_when_latest_row_is_malformed(spark, voiding):
    assert (
        collect_cleaned_claims(spark, [claim(), claim(at="2026-01-02", **voiding)])
        == []
    )


def test_deduplication_breaks_ties_by_greatest_amount_then_provider(spark):
    claims = [
        claim(amount=5.0, provider="z"),
        claim(amount=6.0, provider="a"),
        claim(amount=6.0, provider="b"),
    ]
    assert collect_cleaned_claims(spark, claims, "billed_amount", "provider_id") == [
        (6, "b")
    ]


def test_amounts_are_validated_before_rounding(spark):
    amounts = [0.004, 1.005, 99999999.994, 99999999.995, float("nan")]
    actual = collect_cleaned_claims(
        spark,
        [claim(f"c{n}", amount) for n, amount in enumerate(amounts)],
        "claim_id",
        "billed_amount",
    )
    assert [amount for _, amount in actual] == [
        0,
        money("1.01"),
        money("99999999.99"),
        None,
        None,
    ]


def test_trims_only_spaces_and_preserves_claim_id(spark):
    padded_claim = claim(
        " c", provider="   ", patient=" m\t", code=" X ", desc=" d ", at="soon"
    )
    assert collect_cleaned_claims(spark, [padded_claim]) == [
        (" c", "", "m\t", "X", " d ", 100, None)
    ]


@pytest.mark.parametrize(
    "columns", [silver.BILLING_COLUMNS, silver.PRICING_COLUMNS, ["patient_id"]]
)
def test_column_projection_preserves_values(spark, awkward_dir, columns):
    bronze_df = Dataset(spark, awkward_dir).claims
    assert rows(silver.clean_claims(bronze_df, columns)) == rows(
        silver.clean_claims(bronze_df), *columns
    )


def test_cleaning_is_independent_of_duplicates_and_row_order(spark, awkward_dir):
    bronze_df = Dataset(spark, awkward_dir).claims
    assert rows(silver.clean_claims(bronze_df.union(bronze_df).repartition(5))) == rows(
        silver.clean_claims(bronze_df)
    )


def test_clean_and_rejected_counts_reconcile_with_bronze(spark, awkward_dir):
    bronze_df = Dataset(spark, awkward_dir).traced_claims
    assert (
        silver.clean_claims(bronze_df).count()
        + silver.find_rejected_rows(bronze_df).count()
        == bronze_df.count()
    )


def test_rejection_reasons_match_sql_with_low_hot_key_threshold(spark, awkward_dir):
    rejected_df = silver.find_rejected_rows(
        Dataset(spark, awkward_dir).traced_claims, hot_rows=2
    )
    assert rows(rejected_df) == query_expected_rows(awkward_dir, "silver_rejected_rows")


def test_deduplication_selects_exactly_one_of_identical_rows(spark, lake):
    duplicate_claims = (
        [claim()] * 5
        + [claim(at="2025-12-31")] * 2
        + [claim("void", 0.0)] * 2
        + [claim(None)] * 2
    )
    for _ in range(2):
        lake.bronze.append(with_submitted_date(make_df(spark, duplicate_claims)))
    reason_counts = rows(
        silver.find_rejected_rows(lake.bronze.read_traced()).groupBy("reason").count()
    )
    assert reason_counts == [
        ("bad_amount", 1),
        ("null_claim_id", 4),
        ("repeat", 9 + 3),
        ("superseded", 4),
    ]


def test_spike_must_exceed_three_times_baseline(spark):
    assert days(spark, [100.0, 300.0]) == [(None, False), (100, False)]
    assert days(spark, [100.0, 300.01]) == [(None, False), (100, True)]


def test_zero_baseline_does_not_flag_spike(spark):
    assert days(spark, [0.004, 500.0]) == [(None, False), (0, False)]


def test_baseline_uses_previous_seven_active_days_regardless_of_gaps(spark):
    assert days(spark, [8000.0] + [10.0] * 7 + [31.0], step=20)[-1] == (10, True)


def test_null_claim_date_sorts_first_in_baseline_window(spark):
    claims = [claim("a", 10.0, "unknown"), claim("b", 40.0, "2026-01-01")]
    daily_df = gold.build_daily_billing_from_bronze(make_df(spark, claims))
    assert rows(daily_df, "claim_date", "is_billing_spike") == [
        (None, False),
        (datetime(2026, 1, 1), True),
    ]
