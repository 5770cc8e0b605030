"""Fraud detection queries: investigation worklists, spike rule variants, and evaluation against ground truth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.operators import (
    duplicates,
    evaluation,
    gold,
    investigation,
    networks,
    pricing,
    spike_rules,
)
from claimtide.operators.silver import BILLING_COLUMNS, PRICING_COLUMNS, clean_claims
from claimtide.runtime.scratch import materialize
from claimtide.sources.datasets import Dataset


def flagged_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investigation worklist: each provider with a billing spike, and a summary of its spikes."""
    return investigation.build_provider_worklist(_load_daily_billing(spark, data_dir))


def provider_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's results for five risk signals and the number of signals triggered."""
    data = Dataset(spark, data_dir)
    silver = materialize(clean_claims(data.claims, [*PRICING_COLUMNS, "patient_id"]))
    totals = materialize(
        spike_rules.aggregate_priced_daily_totals(silver, data.catalog)
    )
    daily = gold.build_daily_billing(totals)
    return investigation.build_scorecard(
        gold.build_provider_dimension(totals).select(
            "provider_id", "total_claims", "total_billed"
        ),
        spike_days=daily.filter("is_billing_spike"),
        mix_spike_days=spike_rules.procedure_mix_spikes(totals).filter("is_mix_spike"),
        spike_runs=spike_rules.find_spike_streaks(daily),
        overpriced_claims=pricing.find_overpriced_claims(silver, data.catalog),
        repeat_claims=duplicates.detect_repeat_billing(silver),
    )


def spike_day_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims for every flagged provider-day."""
    silver = clean_claims(Dataset(spark, data_dir).claims)
    return investigation.get_spike_day_claims(
        silver, gold.build_daily_billing(gold.aggregate_daily_totals(silver))
    )


def repeat_billing_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that rebill the same patient and service within a day under a new claim id."""
    return duplicates.detect_repeat_billing(
        clean_claims(Dataset(spark, data_dir).claims, [*PRICING_COLUMNS, "patient_id"])
    )


def provider_patient_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's network of providers with many shared patients, and its number of flagged providers."""
    silver = materialize(
        clean_claims(Dataset(spark, data_dir).claims, [*BILLING_COLUMNS, "patient_id"])
    )
    flags = evaluation.aggregate_provider_flag(
        gold.build_daily_billing(gold.aggregate_daily_totals(silver)),
        "is_billing_spike",
        "is_flagged",
    )
    return networks.build_provider_networks(silver, flags)


def fraud_truth_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth: providers that ever billed above the maximum price of any procedure."""
    return evaluation.get_ground_truth_providers(Dataset(spark, data_dir).claims)


def fraud_confusion_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each provider as a true or false positive or negative of the spike rule."""
    return evaluation.classify_predictions(
        _load_daily_billing(spark, data_dir), fraud_truth_providers(spark, data_dir)
    )


def fraud_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spike rule's provider-level confusion matrix, precision and recall."""
    return evaluation.score_rule(fraud_confusion_by_provider(spark, data_dir))


def false_positive_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each false positive day's largest claim was within its price limit and alone caused the flag."""
    data = Dataset(spark, data_dir)
    silver = clean_claims(data.claims)
    daily = gold.build_daily_billing(gold.aggregate_daily_totals(silver))
    return investigation.explain_false_positives(
        silver, daily, evaluation.get_ground_truth_providers(data.claims), data.catalog
    )


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spike rule's precision and recall for several baseline window sizes and thresholds."""
    return evaluation.sweep_thresholds(
        _load_daily_billing(spark, data_dir), fraud_truth_providers(spark, data_dir)
    )


def procedure_mix_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in daily billing relative to the expected cost of that day's procedures."""
    return spike_rules.procedure_mix_spikes(_load_priced_totals(spark, data_dir))


def persistent_spike_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes that last two or more consecutive calendar days."""
    return spike_rules.find_spike_streaks(_load_daily_billing(spark, data_dir))


def calendar_week_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's spike flag under trailing baselines of seven calendar days and seven active days."""
    return spike_rules.detect_calendar_window_spikes(
        _load_daily_billing(spark, data_dir)
    )


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's spike flag using a baseline that excludes earlier spikes."""
    return spike_rules.detect_spikes_with_clean_baseline(
        _load_daily_billing(spark, data_dir)
    )


def fraud_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard, procedure-mix and multi-day spike rules on the same providers."""
    totals = materialize(_load_priced_totals(spark, data_dir))
    daily = gold.build_daily_billing(totals)
    providers = evaluation.join_provider_flags(
        evaluation.classify_predictions(daily, fraud_truth_providers(spark, data_dir)),
        evaluation.aggregate_provider_flag(
            spike_rules.procedure_mix_spikes(totals), "is_mix_spike", "has_mix_spike"
        ),
        evaluation.aggregate_provider_flag(
            spike_rules.find_spike_streaks(daily), F.lit(True), "has_run"
        ),
    )
    return evaluation.score_rules(
        providers,
        spike="is_flagged",
        procedure_mix="has_mix_spike",
        persistent="has_run",
    )


def fraud_rule_by_provider_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spike rule's precision and recall for providers grouped by daily volume."""
    return evaluation.score_by_volume(
        _load_daily_billing(spark, data_dir), fraud_truth_providers(spark, data_dir)
    )


def spike_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each overbilling provider's detection delay and the amount overbilled during it."""
    data = Dataset(spark, data_dir)
    return evaluation.compute_detection_delay(
        clean_claims(data.claims, PRICING_COLUMNS), data.catalog
    )


def audit_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the spike rule and the catalog price limit against audit verdicts, separately and combined."""
    data = Dataset(spark, data_dir)
    silver = clean_claims(data.claims, PRICING_COLUMNS)
    return evaluation.score_on_audits(
        silver,
        gold.build_daily_billing(gold.aggregate_daily_totals(silver)),
        data.audits,
        data.catalog,
    )


def resubmission_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's increased, decreased and voided resubmissions, and total the change in amount."""
    return duplicates.compute_resubmission_uplift(Dataset(spark, data_dir).claims)


def _load_daily_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.build_daily_billing_from_bronze(Dataset(spark, data_dir).claims)


def _load_priced_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return spike_rules.aggregate_priced_daily_totals(
        clean_claims(data.claims, PRICING_COLUMNS), data.catalog
    )
