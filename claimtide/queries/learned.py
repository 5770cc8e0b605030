"""Queries that train machine learning models and return their scores."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimtide.models import expected_amount, inflation, isolation_forest, peer_groups
from claimtide.operators import evaluation
from claimtide.operators.gold import build_daily_billing_from_bronze
from claimtide.operators.silver import PRICING_COLUMNS, clean_claims
from claimtide.runtime.scratch import materialize
from claimtide.sources.datasets import Dataset

TEST_VERDICTS_FROM = date(2026, 3, 15)
PREDICT_AMOUNTS_FROM = datetime(2026, 3, 1, tzinfo=UTC)


def isolation_forest_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each provider-day and flag the most anomalous 1%."""
    return isolation_forest.score_provider_days(
        build_daily_billing_from_bronze(Dataset(spark, data_dir).claims)
    )


def anomaly_model_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the providers flagged by the spike rule and the anomaly model, with precision and recall for both."""
    claims = Dataset(spark, data_dir).claims
    daily = materialize(build_daily_billing_from_bronze(claims))
    confusion = evaluation.classify_predictions(
        daily, evaluation.get_ground_truth_providers(claims)
    )
    rule_flags = confusion.selectExpr(
        "provider_id", "is_fraud", "is_flagged as rule_flagged"
    )
    model_flags = evaluation.aggregate_provider_flag(
        isolation_forest.score_provider_days(daily), "is_anomaly", "model_flagged"
    )
    providers = materialize(evaluation.join_provider_flags(rule_flags, model_flags))
    return evaluation.with_precision_recall(
        providers, rule="rule_flagged", model="model_flagged"
    )


def inflated_claim_classifier(
    spark: SparkSession, data_dir: str, test_from: date = TEST_VERDICTS_FROM
) -> DataFrame:
    """Predict the probability that each claim is inflated, training on audit verdicts before ``test_from``."""
    data = Dataset(spark, data_dir)
    return inflation.score_claims(
        clean_claims(data.claims, PRICING_COLUMNS), data.audits, data.catalog, test_from
    )


def provider_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers with enough claims by procedure mix; return each one's peer group and distance to centroid."""
    data = Dataset(spark, data_dir)
    return peer_groups.cluster_providers(
        clean_claims(data.claims, ["provider_id", "procedure_code"]), data.catalog
    )


def peer_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean billed amount of each provider with enough claims to its peer group, and flag high outliers."""
    data = Dataset(spark, data_dir)
    silver = materialize(
        clean_claims(data.claims, ["provider_id", "procedure_code", "billed_amount"])
    )
    return peer_groups.find_peer_outliers(
        silver, peer_groups.cluster_providers(silver, data.catalog)
    )


def expected_amount_model(
    spark: SparkSession, data_dir: str, predict_from: datetime = PREDICT_AMOUNTS_FROM
) -> DataFrame:
    """Predict the expected amount of each claim from ``predict_from`` onward, training on earlier claims."""
    silver = clean_claims(Dataset(spark, data_dir).claims, PRICING_COLUMNS)
    return expected_amount.predict_expected_amounts(silver, predict_from)
