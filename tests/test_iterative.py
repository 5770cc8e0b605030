"""Tests for iterative operators against pure-Python reference implementations that use exact arithmetic."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators import networks, pricing
from claimtide.queries.fraud import spike_free_baseline
from claimtide.queries.pricing import procedure_price_ceilings
from tests.helpers import (
    assert_same_rows,
    query_expected_rows,
    make_df,
    sort_rows,
    money,
    rows,
)

PRICE_SCHEMA = schemas.columns(
    procedure_code=schemas.TEXT, billed_amount=schemas.AMOUNT
)
EDGE_SCHEMA = schemas.columns(one=schemas.TEXT, other=schemas.TEXT)
VISIT_SCHEMA = schemas.columns(provider_id=schemas.TEXT, patient_id=schemas.TEXT)


def compute_trimmed_stats(prices):
    by_code = defaultdict(list)
    for code, amount in prices:
        if code is not None and amount is not None:
            by_code[code].append(Fraction(amount))
    for code, amounts in by_code.items():
        sample, trim_rounds = amounts, 0
        while True:
            mean = sum(sample) / len(sample)
            variance = sum((amount - mean) ** 2 for amount in sample) / len(sample)
            inliers = [
                amount
                for amount in sample
                if amount <= mean or (amount - mean) ** 2 <= 9 * variance
            ]
            if len(inliers) == len(sample):
                break
            sample, trim_rounds = inliers, trim_rounds + 1
        yield code, len(amounts), len(sample), trim_rounds, float(mean), max(sample)


def test_price_ceilings(spark, data_dir):
    expected = compute_trimmed_stats(
        query_expected_rows(data_dir, "silver_claims", "procedure_code, billed_amount")
    )
    assert_same_rows(
        rows(procedure_price_ceilings(spark, data_dir)), sort_rows(expected)
    )


@pytest.mark.parametrize("slice_rows", [25, 500_000])
def test_price_ceilings_handle_long_tails_and_boundary_values(spark, slice_rows):
    rng = random.Random(3)
    prices = [
        (f"tail{code}", money(f"{rng.paretovariate(1.1):.2f}"))
        for code in range(6)
        for _ in range(300)
    ]
    # With nine equal amounts, one larger amount has a z-score of exactly 3; with ten, it is just above 3.
    prices += [("tie", money("0.10"))] * 9 + [("tie", money("99999999.99"))]
    prices += [("beyond", money("0.10"))] * 10 + [
        ("beyond", money("0.11")),
        ("single", money(5)),
        (None, money(5)),
    ]
    expected = sort_rows(compute_trimmed_stats(prices))
    assert max(row[3] for row in expected) > 5
    assert_same_rows(
        rows(
            pricing.compute_price_ceilings(
                make_df(spark, prices, PRICE_SCHEMA), slice_rows
            )
        ),
        expected,
    )


def test_outliers_are_detected_when_decimal_products_overflow(spark):
    # Half a trillion amounts each of 1 billion and 3 billion cents: mean 2 billion, standard deviation 1 billion.
    sums = {"n": 10**12, "total": 2 * 10**21, "squares": 5 * 10**30}
    stats = F.struct(
        *[F.lit(Decimal(value)).alias(name) for name, value in sums.items()]
    )
    outlier_flags = [
        pricing._is_outlier(F.lit(Decimal(cents)), stats)
        for cents in (4_999_999_999, 5_000_000_001)
    ]
    assert tuple(spark.range(1).select(*outlier_flags).first()) == (False, True)


def test_spike_free_baseline(spark, data_dir):
    where_clause = "where claim_date is not null and avg_billed_amount is not null"
    non_spike_averages = defaultdict(list)
    expected = []
    days = query_expected_rows(
        data_dir,
        "daily_billing_by_date",
        "provider_id, claim_date, avg_billed_amount",
        where_clause,
    )
    for provider, day, average in days:
        window = non_spike_averages[provider][-7:]
        baseline = (
            (sum(window) / len(window)).quantize(Decimal("1e-10"), ROUND_HALF_UP)
            if window
            else None
        )
        is_spike = bool(baseline) and average > 3 * baseline
        expected.append((provider, day, average, baseline, is_spike))
        if not is_spike:
            non_spike_averages[provider].append(average)
    assert any(row[-1] for row in expected)
    assert rows(spike_free_baseline(spark, data_dir)) == expected


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = [f"chain{i:03d}" for i in range(150)]
    random.Random(5).shuffle(chain)
    leaves = [f"hub{i:03d}" for i in range(80)]
    cycle = ["ring2", "ring0", "ring1", "ring2"]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "hub999") for leaf in leaves),
        *zip(cycle, cycle[1:]),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (chain, [*leaves, "hub999"], cycle[1:])
        for node in sorted(nodes)[1:]
    ]
    assert rows(
        networks.find_connected_components(make_df(spark, edges, EDGE_SCHEMA))
    ) == sort_rows(expected)


def test_edge_requires_three_shared_patients_and_25_percent_overlap_for_both_providers(
    spark,
):
    def make_visits(provider, shared_ids, num_exclusive):
        return [
            (provider, patient)
            for patient in [
                *shared_ids,
                *(f"{provider}-{i}" for i in range(num_exclusive)),
            ]
        ]

    visits = (
        make_visits("quarter", "abc", 9)
        + make_visits("small", "abc", 0)
        + make_visits("under a quarter", "abc", 10)
    )
    visits += (
        make_visits("two shared", "xy", 1)
        + make_visits("also two", "xy", 1)
        + [("two shared", ""), ("also two", "")]
    )
    edges = networks.build_provider_edges(make_df(spark, visits * 2, VISIT_SCHEMA))
    assert [set(edge) for edge in rows(edges)] == [{"quarter", "small"}]


@pytest.mark.parametrize(("providers", "links"), [(50, 50 * 49 // 2), (51, 0)])
def test_placeholder_patients_create_no_edges(spark, providers, links):
    visits = [(f"p{i}", patient) for i in range(providers) for patient in "abc"]
    assert (
        networks.build_provider_edges(make_df(spark, visits, VISIT_SCHEMA)).count()
        == links
    )
