"""Tests for synthetic claims: preserved distributions, anonymization and injected fraud."""

from collections import Counter

from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators import evaluation, gold, pricing
from claimtide.operators.silver import clean_claims
from claimtide.queries.ingest import synthetic_claims
from claimtide.sources.datasets import Dataset
from claimtide.sources.synthetic import (
    PopulationConfig,
    generate_claims,
    generate_claims_like,
    procedure_catalog,
)
from tests.helpers import claim, query_expected_rows, make_df, rows


def test_generated_claims_are_deterministic_and_only_inflated_claims_are_overpriced(
    spark,
):
    claims = generate_claims(spark, PopulationConfig(claims=20_000))
    assert rows(claims) == rows(generate_claims(spark, PopulationConfig(claims=20_000)))
    silver = clean_claims(claims)
    count_exprs = [
        F.count("submitted_at"),
        F.count_distinct("provider_id"),
        F.count_distinct("procedure_code"),
    ]
    assert rows(silver.agg(*count_exprs)) == [(20_000, 40, 6)]
    inflated = claims.filter("is_inflated")
    assert rows(
        pricing.find_overpriced_claims(silver, procedure_catalog(spark)), "claim_id"
    ) == rows(inflated, "claim_id")
    fraud_providers = rows(evaluation.get_ground_truth_providers(claims), "provider_id")
    assert len(fraud_providers) == 2 and set(fraud_providers) == set(
        rows(inflated, "provider_id")
    )


def test_spike_rule_detects_providers_with_injected_fraud(spark):
    claims = generate_claims(spark, PopulationConfig(claims=10_000))
    confusion = evaluation.classify_predictions(
        gold.build_daily_billing_from_bronze(claims),
        evaluation.get_ground_truth_providers(claims),
    )
    assert rows(evaluation.score_rule(confusion), "true_positives", "recall_rate") == [
        (2, 1.0)
    ]


def test_synthetic_claims_preserve_volumes_without_leaking_real_ids(spark, data_dir):
    filter_sql = "semi join procedure_catalog using (procedure_code) where submitted_at is not null"
    columns = (
        "provider_id, procedure_code, submitted_at::date::varchar, claim_id, patient_id"
    )
    real = query_expected_rows(data_dir, "silver_claims", columns, filter_sql)
    day = F.substring("submitted_at", 1, 10)
    synthetic = rows(
        synthetic_claims(spark, data_dir),
        "provider_id",
        "procedure_code",
        day,
        "claim_id",
        "patient_id",
    )

    def build_provider_profiles(claims):
        """Return each provider's claim counts by procedure and day, omitting the provider ID."""
        counts = Counter(row[:3] for row in claims)
        providers = {provider for provider, *_ in counts}
        return sorted(
            sorted((*key[1:], n) for key, n in counts.items() if key[0] == provider)
            for provider in providers
        )

    def extract_ids(claims):
        return {row[position] for row in claims for position in (0, 3, 4)}

    assert build_provider_profiles(synthetic) == build_provider_profiles(real)
    assert len({row[3] for row in synthetic}) == len(real)
    assert not extract_ids(synthetic) & extract_ids(real)


def test_synthetic_amounts_are_within_catalog_range_except_for_injected_fraud(
    spark, sample_dir
):
    data = Dataset(spark, sample_dir)
    synthetic = generate_claims_like(
        clean_claims(data.claims), data.catalog, fraud_share=0.3
    )
    priced = synthetic.join(data.catalog.drop("procedure_desc"), "procedure_code")
    amount = F.col("billed_amount")
    low = F.col("min_price")
    high = F.col("max_price")
    is_in_range = F.when(
        F.col("is_inflated"), amount.between(4 * low, 6 * high)
    ).otherwise(amount.between(low, high))
    assert rows(priced.groupBy(is_in_range).count()) == [(True, synthetic.count())]

    providers = synthetic.groupBy("provider_id").agg(
        F.count_if("is_inflated").alias("inflated"), F.count("*")
    )
    fraud_counts = [
        (inflated, total) for _, inflated, total in rows(providers) if inflated
    ]
    assert 0 < len(fraud_counts) < providers.count() / 2
    assert (
        0.12
        < sum(inflated for inflated, _ in fraud_counts)
        / sum(total for _, total in fraud_counts)
        < 0.18
    )


def test_synthetic_claims_depend_on_secret_but_not_on_real_amounts_or_patients(spark):
    catalog = make_df(spark, [("AA100", "Visit", 10.0, 100.0)], schemas.PROCEDURE)

    def synthesize(secret, **overrides):
        claims = [
            claim("a", **overrides),
            claim("undated", at=None),
            claim("unknown", code="XX"),
        ]
        return rows(
            generate_claims_like(clean_claims(make_df(spark, claims)), catalog, secret)
        )

    assert len(synthesize("one")) == 1
    assert (
        synthesize("one")
        == synthesize("one", amount=7.0, patient=None, at="2026-01-01T23:59:59")
        != synthesize("two")
    )


def test_synthetic_ids_are_not_reproducible_from_real_claims_and_defaults(
    spark, sample_dir
):
    def generate_ids():
        return {
            value
            for row in rows(
                synthetic_claims(spark, sample_dir), *schemas.CLAIM.names[:3]
            )
            for value in row
        }

    assert not generate_ids() & generate_ids()
