"""Query results compared with hand-computed values, using rows exactly at or just beyond each threshold."""

from datetime import date, datetime

import pytest

from claimtide import schemas
from claimtide.operators import evaluation, gold
from claimtide.operators.serving import select_flagged_spikes
from tests import awkward_data
from tests.helpers import (
    assert_same_rows,
    claim,
    make_df,
    sort_rows,
    message,
    money,
    rows,
    running_queries,
)


def january(day):
    return date(2026, 1, day)


def make_provider_claims(provider, *claim_specs):
    """Build a provider's claims from (day of January, amount, procedure code) tuples."""
    return [
        claim(
            f"{provider}-{index}",
            amount,
            f"{january(day)}T10:00:00",
            provider,
            code=code,
        )
        for index, (day, amount, code) in enumerate(claim_specs)
    ]


def line(line_number, text):
    return "claims.jsonl", line_number, datetime(2026, 4, 2), text


CLAIMS = [
    # Exactly three times the baseline, and exactly at the maximum catalog price.
    *make_provider_claims("edge", (1, 10.0, "A"), (2, 30.0, "A")),
    # One cent above the threshold is a spike. So is the next day: 60.02 exceeds three times 20.005.
    *make_provider_claims("over", (1, 10.0, "A"), (2, 30.01, "A"), (3, 60.02, "A")),
    # Seven days later, one expensive procedure at its maximum price; without it the day is exactly 3x the baseline.
    *make_provider_claims("dear", (1, 10.0, "A"), (8, 1500.0, "B"), (8, 30.0, "A")),
    # Eight days later, one cent above the highest price in the catalog.
    *make_provider_claims("fraud", (1, 10.0, "A"), (9, 1500.01, "B")),
]
TABLES = {
    "claims_submitted": [
        *CLAIMS,
        CLAIMS[0],
        claim(None, provider="nameless"),
        claim("void", 0.0, provider="edge"),
    ],
    "procedure_catalog": [("A", "Visit", 10.0, 30.0), ("B", "Scan", 500.0, 1500.0)],
    "claim_audits": [
        (1, "edge-1", january(20), False),
        (2, "over-1", january(20), False),
        (3, "over-1", january(20), True),
        (4, "dear-1", january(20), False),
        (5, "dear-1", january(21), None),
        (6, "fraud-0", january(20), True),
    ],
    "landing_lines": [
        line(1, '{"claim_id": "files"}'),
        line(2, '{"claim_id": "same", "billed_amount": 1}'),
        line(3, '{"claim_id": "other", "billed_amount": 1}'),
    ],
    "claim_messages": [
        message(
            {"claim_id": "same", "billed_amount": 1.0},
            key=b"same",
            partition=0,
            offset=5,
        ),
        message(
            {"claim_id": "same", "billed_amount": 1.0},
            key=b"same",
            partition=1,
            offset=7,
        ),
        message(
            {"claim_id": "other", "billed_amount": 1},
            key=b"other",
            partition=0,
            offset=6,
        ),
        message(
            {"claim_id": "other", "billed_amount": 1.01},
            key=b"other",
            partition=0,
            offset=9,
        ),
        message({"claim_id": "topic"}, partition=1, offset=8),
    ],
}

# Threshold -> (spike days, false positive providers). The single fraudulent provider is detected at every threshold.
EXPECTED_THRESHOLD_SWEEP = {
    "2.0": (5, 3),
    "2.5": (5, 3),
    "3.0": (4, 2),
    "4.0": (2, 1),
    "5.0": (2, 1),
}

EXPECTED_RESULTS = {
    "flagged_providers": [
        ("dear", 2, 1, january(8), january(8), 1530, money("76.50")),
        ("fraud", 2, 1, january(9), january(9), money("1500.01"), 150),
        ("over", 3, 2, january(2), january(3), money("90.03"), 3),
    ],
    "persistent_spike_runs": [("over", january(2), january(3), 2, 2, money("90.03"))],
    "procedure_mix_spikes": [
        *[
            (provider, january(1), 10, 20, money("0.5"), None, False)
            for provider in ("dear", "edge", "fraud", "over")
        ],
        ("dear", january(8), 1530, 1020, money("1.5"), money("0.5"), False),
        ("edge", january(2), 30, 20, money("1.5"), money("0.5"), False),
        (
            "fraud",
            january(9),
            money("1500.01"),
            1000,
            money("1.50001"),
            money("0.5"),
            True,
        ),
        ("over", january(2), money("30.01"), 20, money("1.5005"), money("0.5"), True),
        (
            "over",
            january(3),
            money("60.02"),
            20,
            money("3.001"),
            money("1.00025"),
            True,
        ),
    ],
    "calendar_week_spikes": [
        *[
            (provider, january(1), 10, False, 0, None, False)
            for provider in ("dear", "edge", "fraud", "over")
        ],
        ("dear", january(8), 765, True, 1, 10, True),
        ("edge", january(2), 30, False, 1, 10, False),
        ("fraud", january(9), money("1500.01"), True, 0, None, False),
        ("over", january(2), money("30.01"), True, 1, 10, True),
        ("over", january(3), money("60.02"), True, 2, money("20.005"), True),
    ],
    "spike_threshold_sweep": [
        (
            lookback,
            money(threshold),
            spike_days,
            1,
            false_positives,
            0,
            3 - false_positives,
            1 / (1 + false_positives),
            1.0,
        )
        for lookback in (3, 7, 14)
        for threshold, (spike_days, false_positives) in EXPECTED_THRESHOLD_SWEEP.items()
    ],
    "false_positive_root_cause": [
        ("dear", january(8), 2, "dear-1", "B", "Visit", 1500, True, True),
        ("over", january(2), 1, "over-1", "A", "Visit", money("30.01"), False, True),
        ("over", january(3), 1, "over-2", "A", "Visit", money("60.02"), False, True),
    ],
    "provider_procedure_mix": [
        ("dear", "A", 2, 2 / 3, 20.0, 150.03 / 6),
        ("dear", "B", 1, 1 / 3, 1500.0, 1500.01),
        ("edge", "A", 2, 1.0, 20.0, 150.03 / 6),
        ("fraud", "A", 1, 0.5, 10.0, 180.03 / 7),
        ("fraud", "B", 1, 0.5, 1500.01, 1500.0),
        ("over", "A", 3, 1.0, 100.03 / 3, 18.0),
    ],
    "correction_flag_impact": [
        ("edge", january(2), "raised", 30, 30, 10, money("9.99")),
        ("over", january(2), "cleared", money("30.01"), 30, 10, 10),
    ],
    "batch_stream_reconciliation": [
        ("files", 1, 0, "batch_only"),
        ("other", 1, 2, "different"),
        ("same", 1, 2, "same"),
        ("topic", 0, 1, "stream_only"),
    ],
    "tier_reconciliation": [
        ("bronze", 13, 11, 5, None),
        *[
            (tier, count, 10, 4, money("3190.04"))
            for tier, count in (("daily", 9), ("providers", 4), ("silver", 10))
        ],
    ],
    "message_key_routing_audit": [(0, 3, 5, 9, 0, 2, 1), (1, 2, 7, 8, 1, 1, 1)],
    "fraud_rule_by_provider_size": [(1, 1, 2, 0, 1, 1 / 3, 1.0)],
    "audit_rule_agreement": [
        ("both", 1, 0, 1, 2, 1.0, 0.5),
        ("either", 1, 1, 1, 1, 0.5, 0.5),
        ("over_price", 1, 0, 1, 2, 1.0, 0.5),
        ("spike_day", 1, 1, 1, 1, 0.5, 0.5),
    ],
}
CORRECTIONS = [
    (1, "edge-0", 9.99, datetime(2026, 4, 1)),
    (2, "over-1", 30.0, datetime(2026, 4, 1)),
]


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    data_dir = awkward_data.write(
        tmp_path_factory.mktemp("worked"), TABLES | {"claim_corrections": CORRECTIONS}
    )
    with running_queries(request, spark, data_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(answers, name):
    assert_same_rows(answers[name].result()[1], sort_rows(EXPECTED_RESULTS[name]))


def test_volume_bucket_lower_bound_is_inclusive(spark):
    raw = make_df(
        spark,
        [
            *make_provider_claims("two", (1, 1.0, "A"), (1, 1.0, "A")),
            *make_provider_claims("one", (1, 1.0, "A")),
        ],
    )
    scores = evaluation.score_by_volume(
        gold.build_daily_billing_from_bronze(raw),
        evaluation.get_ground_truth_providers(raw),
    )
    assert rows(scores, "claims_per_day_from", "true_negatives") == [(1, 1), (2, 1)]


def test_dashboard_spikes_are_sorted_by_date(spark):
    days = [9, 2, 30, 1, 17, 5]
    mart = [
        {
            "provider_id": f"p{99 - day}",
            "claim_date": january(day),
            "is_billing_spike": True,
        }
        for day in days
    ]
    spikes = select_flagged_spikes(make_df(spark, mart, schemas.MART)).collect()
    assert [row.claim_date.day for row in spikes] == [1, 2, 5, 9, 17, 30]
