"""Test delivery and provider reports on cases small enough to verify by hand."""

from datetime import date, datetime

from claimtide import schemas
from claimtide.operators import (
    deliveries,
    duplicates,
    evaluation,
    investigation,
    pricing,
)
from claimtide.operators.silver import clean_claims
from claimtide.sources.datasets import Dataset
from tests.helpers import assert_same_rows, claim, query_expected_rows, make_df, rows


def test_resubmissions_are_compared_with_first_valid_row(spark):
    def make_versions(claim_id, *amounts):
        return [
            claim(claim_id, amount, f"2026-01-0{day}")
            for day, amount in enumerate(amounts, start=1)
        ]

    claims = (
        make_versions("raised", None, 10.0, 5.0, 40.0)
        + make_versions("lowered", 20.0, 19.0)
        + make_versions("void", 50.0, 0.0)
    )
    claims += make_versions("redelivered", 7.0) * 3 + make_versions("never sound", -1.0)
    assert rows(duplicates.compute_resubmission_uplift(make_df(spark, claims))) == [
        ("p1", 4, 1, 1, 1, 29)
    ]


def test_arrival_lag_counts_redelivered_claims_once(spark):
    def make_arrival(claim_id, received_day, submitted_at="2026-01-01T23:00:00"):
        return claim(claim_id, at=submitted_at) | {
            "received_at": datetime(2026, 1, received_day)
        }

    arrivals = [
        make_arrival("a", 2),
        make_arrival("a", 9),
        make_arrival("b", 2),
        make_arrival("c", 1, "soon"),
        make_arrival("c", 5),
    ]
    arrivals += [make_arrival("early", 1, "2026-01-03"), make_arrival(None, 7)]
    lag_df = deliveries.compute_arrival_lag(
        make_df(
            spark,
            arrivals,
            schemas.columns(schemas.CLAIM, received_at=schemas.TIMESTAMP),
        )
    )
    assert rows(lag_df) == [(-2, 1, 0.25), (1, 2, 0.75), (4, 1, 1.0)]


def test_export_is_compared_with_previous_export_for_same_claim_date(spark):
    def make_row(export_day, provider, claim_day, is_spike):
        return (
            provider,
            date(2025, 12, claim_day),
            1,
            None,
            None,
            None,
            is_spike,
            "f",
            1,
            datetime(2026, 1, export_day),
        )

    first_export = [
        make_row(1, "kept", 1, False),
        make_row(1, "cleared", 1, True),
        make_row(1, "gone", 1, True),
    ]
    other_date_export = [make_row(2, "kept", 2, False)]
    last_export = [
        make_row(3, "kept", 1, False),
        make_row(3, "cleared", 1, False),
        make_row(3, "new", 1, None),
    ]
    changes_df = deliveries.find_restatements(
        make_df(
            spark,
            first_export + other_date_export + last_export,
            schemas.SERVING_BY_DAY,
        )
    )
    assert rows(changes_df, "provider_id", "change_type", "old_flag", "new_flag") == [
        ("cleared", "restated", True, False),
        ("gone", "withdrawn", True, None),
        ("new", "added", None, None),
    ]


def test_exposure_ranking_matches_sql_with_small_slices(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    ranked_df = pricing.overbilling_exposure(
        clean_claims(dataset.claims), dataset.catalog, slice_rows=2
    )
    assert_same_rows(
        rows(ranked_df), query_expected_rows(awkward_dir, "overbilling_exposure")
    )


def test_detection_delay_spans_first_overpriced_claim_to_next_flag(spark):
    def make_daily_claims(provider, *amounts):
        daily_amounts = enumerate(amounts, start=1)
        return [
            claim(f"{provider}{day}", amount, f"2026-01-0{day}", provider)
            for day, amount in daily_amounts
        ]

    # Day 2 for provider "caught" is a spike within the catalog price range, before any overbilling.
    claims = make_daily_claims(
        "caught", 10.0, 90.0, 110.0, 50.0, 900.0, 101.0
    ) + make_daily_claims("missed", 150.0, 160.0)
    claims += make_daily_claims("honest", 10.0, 100.0) + [
        claim("undated", 500.0, None, "only undated")
    ]
    catalog_df = make_df(spark, [("AA100", "Visit", 10.0, 100.0)], schemas.PROCEDURE)
    assert rows(
        evaluation.compute_detection_delay(
            clean_claims(make_df(spark, claims)), catalog_df
        )
    ) == [
        ("caught", date(2026, 1, 3), date(2026, 1, 5), 2, 811, 10),
        ("missed", date(2026, 1, 1), None, None, 110, 110),
    ]


def test_scorecard_includes_providers_without_findings(spark):
    def make_providers_df(*provider_ids):
        schema = schemas.columns(provider_id=schemas.TEXT, total_billed=schemas.TOTAL)
        return make_df(
            spark, [(provider_id, None) for provider_id in provider_ids], schema
        )

    scorecard_df = investigation.build_scorecard(
        make_providers_df("", "a", "b"),
        spikes=make_providers_df("a", "a", ""),
        repeats=make_providers_df("a"),
    )
    assert rows(scorecard_df) == [
        ("", None, 1, 0, 1),
        ("a", None, 2, 1, 2),
        ("b", None, 0, 0, 0),
    ]
