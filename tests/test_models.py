"""Model tests: accuracy on held-out data, determinism and absence of data leakage."""

import math
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.models import (
    expected_amount,
    inflation,
    isolation_forest,
    metrics,
    peer_groups,
)
from claimtide.operators.gold import build_daily_billing_from_bronze
from claimtide.operators.silver import clean_claims
from claimtide.queries import learned, sql
from claimtide.sources.datasets import Dataset
from tests.helpers import (
    claim,
    query_expected_rows,
    get_final_plan,
    make_df,
    rows,
    run_sql,
)

SCORE_SCHEMA = schemas.columns(
    provider_id=schemas.TEXT, claim_date=schemas.DATE, anomaly_score=schemas.REAL
)


@pytest.fixture
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir)


def auc(pairs):
    """Compute the ROC AUC of (label, score) pairs using the rank-sum formula."""
    labels = np.array([label for label, _ in pairs])
    ranks = pd.Series([score for _, score in pairs]).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_roc_auc_counts_ties_as_half(spark):
    pairs = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (False, 0.95)]
    scored_df = make_df(
        spark, pairs, schemas.columns(label=schemas.FLAG, score=schemas.REAL)
    )
    assert metrics.roc_auc(scored_df, "score", "label") == pytest.approx(auc(pairs))
    assert metrics.roc_auc(scored_df.where("label"), "score", "label") is None


def test_anomalies_are_top_one_percent_of_scorable_days(spark, data_dir):
    scored_rows = rows(learned.isolation_forest_day_scores(spark, data_dir))
    scorable_filter = "where claim_date is not null and avg_billed_amount is not null and rolling_7day_avg_billed > 0"
    days = query_expected_rows(
        data_dir,
        "daily_billing_by_date",
        "provider_id, claim_date, is_billing_spike",
        scorable_filter,
    )
    assert [row[:3] for row in scored_rows] == days
    assert all(0 <= row[3] <= 1 for row in scored_rows)
    flags = [row[4] for row in sorted(scored_rows, key=lambda row: -row[3])]
    top_n = math.ceil(len(days) / 100)
    assert flags == [True] * top_n + [False] * (len(days) - top_n)


def test_isolation_forest_detects_spikes_regardless_of_partitioning(sample):
    daily_df = build_daily_billing_from_bronze(sample.claims)
    scored_rows = rows(isolation_forest.score_provider_days(daily_df))
    assert auc([row[2:4] for row in scored_rows]) >= 0.85
    assert (
        rows(isolation_forest.score_provider_days(daily_df.repartition(5)))
        == scored_rows
    )


def test_tree_samples_are_disjoint_and_uniform_on_large_input(spark):
    days_df = spark.range(120_000).withColumns(
        {"provider_id": F.col("id").cast("string"), "claim_date": F.lit(0)}
    )

    def collect_samples(seed):
        return rows(
            isolation_forest.sample_rows_per_tree(days_df, 100, 256, seed), "tree", "id"
        )

    samples = collect_samples(0)
    assert Counter(tree for tree, _ in samples) == dict.fromkeys(range(100), 256)
    assert len({day for _, day in samples}) == 25_600
    assert min(Counter(day // 12_000 for _, day in samples).values()) > 2_300
    assert len({day for _, day in samples + collect_samples(1)}) > 44_000


def test_clustering_handles_high_cardinality_catalog(spark):
    code = F.format_string("C%05d", "id")
    catalog_df = spark.range(25_000).select(code.alias("procedure_code"))
    billed_df = spark.range(400).select(
        (F.col("id") % 8).alias("provider"), (F.col("id") % 2 * 24_999).alias("id")
    )
    silver_df = billed_df.select(
        F.col("provider").cast("string").alias("provider_id"),
        code.alias("procedure_code"),
    )
    actual = rows(
        peer_groups.cluster_providers(silver_df, catalog_df),
        "provider_id",
        "cluster_no",
        "distance",
    )
    assert actual == [(str(provider), provider % 2, 0) for provider in range(8)]


def test_top_fraction_breaks_score_ties_by_key(spark):
    days = [
        (f"p{n % 3}", date(2026, 1, 1) + timedelta(n), 0.9 if n < 4 else 0.5)
        for n in range(200)
    ]
    flagged_df = isolation_forest.flag_top_fraction(
        make_df(spark, days, SCORE_SCHEMA), Fraction(1, 2), slice_rows=10
    )
    assert rows(flagged_df.where("is_anomaly"), *SCORE_SCHEMA.names) == sorted(
        days[:4] + sorted(days[4:])[:96]
    )


def test_benchmark_metrics_match_provider_predictions(spark, data_dir):
    actual = rows(learned.anomaly_model_benchmark(spark, data_dir))
    rule_rows = query_expected_rows(
        data_dir, "fraud_confusion_by_provider", "provider_id, is_fraud, is_flagged"
    )
    assert [row[:3] for row in actual] == rule_rows
    anomalous_providers = rows(
        learned.isolation_forest_day_scores(spark, data_dir).where("is_anomaly"),
        "provider_id",
    )
    assert {row[:1] for row in actual if row[3]} == set(anomalous_providers)
    true_positives = sum(row[1] and row[3] for row in actual)
    (rule_metrics,) = query_expected_rows(
        data_dir, "fraud_rule_evaluation", "precision_rate, recall_rate"
    )
    model_metrics = (
        true_positives / sum(row[3] for row in actual),
        true_positives / sum(row[1] for row in actual),
    )
    assert {row[4:] for row in actual} == {rule_metrics + model_metrics}


def test_every_claim_gets_latest_audit_label_and_score(spark, data_dir):
    actual = rows(learned.inflated_claim_classifier(spark, data_dir))
    _, expected = run_sql(
        data_dir,
        f"""select claim_id, case audited_on < '2026-03-15' when true then 'train' when false then 'test'
            else 'unlabelled' end, is_inflated
        from ({sql.get_sql_statement("silver_claims")}) left join (
            from claim_audits where is_inflated is not null
            qualify row_number() over (partition by claim_id order by audited_on desc, audit_id desc) = 1
        ) using (claim_id)""",
    )
    assert [row[:3] for row in actual] == expected
    assert all(0 <= row[3] <= 1 for row in actual)


def test_classifier_predicts_test_labels_without_leakage(sample):
    def score_with_audits(audits_df):
        return inflation.score_claims(
            clean_claims(sample.claims),
            audits_df,
            sample.catalog,
            learned.TEST_VERDICTS_FROM,
        )

    scored_df = score_with_audits(sample.audits)
    assert (
        auc(rows(scored_df.where("split = 'test'"), "is_inflated", "inflation_score"))
        >= 0.75
    )
    is_test = F.col("audited_on") >= learned.TEST_VERDICTS_FROM
    flipped_df = score_with_audits(
        sample.audits.withColumn(
            "is_inflated", F.col("is_inflated") != is_test
        ).repartition(3)
    )
    assert rows(flipped_df, "claim_id", "inflation_score") == rows(
        scored_df, "claim_id", "inflation_score"
    )


def test_classifier_falls_back_to_price_without_labels(spark):
    silver_df = clean_claims(
        make_df(
            spark,
            [
                claim("dear", 500.0),
                claim("fair", 50.0),
                claim("odd", code=None, at=None),
            ],
        )
    )
    catalog_df = make_df(spark, [("AA100", "Visit", 10.0, 100.0)], schemas.PROCEDURE)
    scored_df = inflation.score_claims(
        silver_df, make_df(spark, [], schemas.AUDIT), catalog_df, date(2026, 3, 15)
    )
    scores = dict(rows(scored_df, "claim_id", "inflation_score"))
    assert 1 >= scores["dear"] > scores["fair"] >= 0 and 0 <= scores["odd"] <= 1


def test_peer_distances_are_measured_to_cluster_centroid(spark, data_dir, sample_dir):
    catalog_join = "semi join procedure_catalog using (procedure_code)"
    claims = query_expected_rows(
        data_dir, "silver_claims", "provider_id, procedure_code", catalog_join
    )
    counts = pd.Series(Counter(claims)).unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 20]
    code_shares = counts.div(counts.sum(axis=1), axis=0)
    assignments = rows(learned.provider_peer_clusters(spark, data_dir))
    actual = pd.DataFrame(
        assignments, columns=["id", "claims", "group", "distance"]
    ).set_index("id")
    assert actual["claims"].to_dict() == counts.sum(axis=1).to_dict()
    assert set(actual["group"]) <= set(range(8))
    distances = np.linalg.norm(
        code_shares - code_shares.groupby(actual["group"]).transform("mean"), axis=1
    )
    assert actual["distance"][code_shares.index].to_numpy() == pytest.approx(
        distances, abs=1e-12
    )
    if data_dir == sample_dir:
        assert (distances**2).sum() <= 0.35 * (
            (code_shares - code_shares.mean()) ** 2
        ).to_numpy().sum()


def test_peer_groups_are_independent_of_partitioning(sample):
    silver_df = clean_claims(sample.claims)
    first_df, second_df = (
        peer_groups.cluster_providers(df, sample.catalog)
        for df in (silver_df, silver_df.repartition(5))
    )
    assert rows(first_df, "provider_id", "cluster_no") == rows(
        second_df, "provider_id", "cluster_no"
    )


def test_identical_procedure_mixes_share_cluster_despite_unused_clusters(spark):
    claims = [
        claim(f"{name}{n}", provider=name, code=code)
        for name, code in zip("abc", "XXY")
        for n in range(20)
    ]
    catalog_df = make_df(
        spark, [(code, code, 1.0, 2.0) for code in "XY"], schemas.PROCEDURE
    )
    clusters_df = peer_groups.cluster_providers(
        clean_claims(make_df(spark, claims)), catalog_df
    )
    assert rows(clusters_df) == [
        ("a", 20, 0, 0.0),
        ("b", 20, 0, 0.0),
        ("c", 20, 1, 0.0),
    ]


def test_peer_z_scores_use_leave_one_out_statistics(spark, data_dir):
    actual = rows(learned.peer_price_outliers(spark, data_dir))
    means = dict(
        query_expected_rows(data_dir, "dim_providers", "provider_id, avg_billed_amount")
    )
    assignments = rows(
        learned.provider_peer_clusters(spark, data_dir), "provider_id", "cluster_no"
    )
    assert [row[:2] for row in actual] == assignments
    for provider, group, mean, peer_mean, z_score, is_outlier in actual:
        peer_amounts = [
            float(means[other])
            for other, other_group, *_ in actual
            if other_group == group and other != provider
        ]
        assert mean == means[provider]
        assert peer_mean == (
            pytest.approx(np.mean(peer_amounts)) if peer_amounts else None
        )
        if len(set(peer_amounts)) > 1:
            expected_z_score = (float(mean) - np.mean(peer_amounts)) / np.std(
                peer_amounts
            )
            assert (z_score, is_outlier) == (
                pytest.approx(expected_z_score),
                expected_z_score > 3,
            )
        else:
            assert (z_score, is_outlier) == (None, False)


def test_consistently_overbilling_provider_is_peer_outlier(spark):
    amounts = {
        "a": 50.0,
        "b": 51.0,
        "c": 52.0,
        "d": 53.0,
        "dear": 99_999_999.0,
        "alone": 9.0,
        "no amounts": 1e12,
    }
    silver_df = clean_claims(
        make_df(
            spark,
            [claim(name, amount, provider=name) for name, amount in amounts.items()],
        )
    )
    assignments = [(name, int(name == "alone")) for name in amounts]
    clusters_df = make_df(
        spark,
        assignments,
        schemas.columns(provider_id=schemas.TEXT, cluster_no=schemas.COUNT),
    )
    result_df = peer_groups.find_peer_outliers(silver_df, clusters_df)
    assert rows(result_df.where("is_outlier"), "provider_id", "peer_mean_billed") == [
        ("dear", 51.5)
    ]
    assert rows(result_df.where("z_score is null"), "provider_id") == [("alone",)]


def test_expected_amount_model_beats_global_median_baseline(spark, sample_dir):
    actual = rows(learned.expected_amount_model(spark, sample_dir))
    columns = "claim_id, provider_id, procedure_code, billed_amount"
    amount_filter = "where billed_amount is not null"
    test_rows = query_expected_rows(
        sample_dir,
        "silver_claims",
        columns,
        f"{amount_filter} and submitted_at >= '2026-03-01'",
    )
    assert [row[:4] for row in actual] == test_rows
    train_rows = query_expected_rows(
        sample_dir,
        "silver_claims",
        "billed_amount",
        f"{amount_filter} and submitted_at < '2026-03-01'",
    )
    baseline = median(amount for (amount,) in train_rows)
    assert (
        median(abs(float(row[3]) - row[4]) for row in actual)
        <= median(abs(row[3] - baseline) for row in actual) / 2
    )


def test_held_out_amounts_do_not_leak_into_predictions(spark, awkward_dir):
    silver_df = clean_claims(Dataset(spark, awkward_dir).claims)
    cutoff = learned.PREDICT_AMOUNTS_FROM
    amount = F.col("billed_amount")
    halved_df = silver_df.withColumn(
        "billed_amount",
        F.when(F.col("submitted_at") >= cutoff, amount / 2).otherwise(amount),
    )
    first_df, second_df = (
        expected_amount.predict_expected_amounts(df, cutoff)
        for df in (silver_df, halved_df.repartition(3))
    )
    assert rows(first_df, "claim_id", "expected_amount") == rows(
        second_df, "claim_id", "expected_amount"
    )


def test_expected_amount_falls_back_to_provider_then_global_then_zero(spark):
    train_claims = [
        claim("a", 10.0),
        claim("b", 50.0, code="B", provider="p2"),
        claim("c", 90.0, code="C", provider="p3"),
    ]
    test_claims = [
        claim("padded code", at="2026-03-01", code="aa100\t", provider="p3"),
        claim("new code", at="2026-03-01", code="N", provider="p3"),
        claim("all new", at="2026-03-01", code=None, provider="p9"),
    ]

    def predict_amounts(claims):
        predictions_df = expected_amount.predict_expected_amounts(
            clean_claims(make_df(spark, claims)), learned.PREDICT_AMOUNTS_FROM
        )
        return dict(rows(predictions_df, "claim_id", "expected_amount"))

    assert predict_amounts(train_claims + test_claims) == {
        "padded code": 10,
        "new code": 90,
        "all new": 50,
    }
    assert set(predict_amounts(test_claims).values()) == {0}


def test_provider_day_features_are_not_broadcast(spark, awkward_dir):
    assert "Broadcast" not in get_final_plan(
        learned.inflated_claim_classifier(spark, awkward_dir)
    )
