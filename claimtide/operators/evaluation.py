"""Evaluate how well rules detect fraudulent providers.

Ground truth comes from the raw claims: a provider is fraudulent if it ever billed more than any procedure
can legitimately cost. Rules are scored at the provider level by precision and recall.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.money import exceeds_limit, safe_divide, is_spike
from claimtide.functions.times import utc_date
from claimtide.operators.gold import (
    DAY_KEY,
    cast_claim_date,
    build_daily_billing,
    aggregate_daily_totals,
    trailing_mean,
)

# The highest legitimate price of any procedure.
MAX_LEGITIMATE_PRICE = 1500.0

SWEEP_LOOKBACKS = (3, 7, 14)
SWEEP_THRESHOLDS = tuple(Decimal(text) for text in ("2.0", "2.5", "3.0", "4.0", "5.0"))

# Lower bounds of the volume bands, in claims per active day.
VOLUME_BANDS = (1, 2, 5, 20, 100)


def get_ground_truth_providers(
    bronze_df: DataFrame, max_price: float = MAX_LEGITIMATE_PRICE
) -> DataFrame:
    """Return providers with any raw row above ``max_price``, including duplicate, superseded and voided rows."""
    implausible_df = bronze_df.filter(
        F.col("provider_id").isNotNull()
        & exceeds_limit(F.col("billed_amount"), max_price)
    )
    return implausible_df.groupBy(F.trim("provider_id").alias("provider_id")).agg(
        F.count("*").alias("implausible_rows"),
        F.count_distinct("claim_id").alias("implausible_claims"),
        F.max("billed_amount").alias("max_billed_amount"),
    )


def aggregate_provider_flag(
    daily_df: DataFrame, flag: Column | str, output_col: str
) -> DataFrame:
    """Return one row per provider, with ``output_col`` indicating whether ``flag`` is true on any of its rows."""
    return daily_df.groupBy("provider_id").agg(F.bool_or(flag).alias(output_col))


def classify_predictions(daily_df: DataFrame, ground_truth_df: DataFrame) -> DataFrame:
    """Label the spike rule's outcome as TP, FP, FN or TN for every provider in either input."""
    is_flagged = F.col("is_flagged")
    is_fraud = F.col("is_fraud")
    outcome = (
        F.when(is_flagged & is_fraud, "TP")
        .when(is_flagged, "FP")
        .when(is_fraud, "FN")
        .otherwise("TN")
    )
    return _join_ground_truth(
        aggregate_provider_flag(daily_df, "is_billing_spike", "is_flagged"),
        ground_truth_df,
    ).withColumn("outcome", outcome)


def score_rule(providers: DataFrame, flag: str = "is_flagged") -> DataFrame:
    """Score a provider flag against ``is_fraud``, returning confusion matrix counts, precision and recall in one row."""
    return _score_rules_by_group(providers, [([], F.col(flag))])


def score_rules(providers: DataFrame, **flags: str) -> DataFrame:
    """Compute the :func:`score_rule` metrics for several flag columns in one pass, with one row per ``rule_name``."""
    return _score_rules_by_group(
        providers,
        [
            ([F.lit(name).alias("rule_name")], F.col(flag))
            for name, flag in flags.items()
        ],
    )


def join_provider_flags(providers: DataFrame, *flag_dfs: DataFrame) -> DataFrame:
    """Left-join other rules' provider flags, defaulting to false for providers missing from a rule's output."""
    for flag_df in flag_dfs:
        providers = providers.join(flag_df, "provider_id", "left")
    return providers.fillna(False)


def with_precision_recall(providers: DataFrame, **flags: str) -> DataFrame:
    """Add each flag's overall rates to every row, as ``<name>_precision`` and ``<name>_recall``."""
    scores = score_rules(providers, **flags).collect()
    rates = {
        f"{row.rule_name}_{metric}": row[f"{metric}_rate"]
        for row in scores
        for metric in ("precision", "recall")
    }
    return providers.withColumns(
        {name: F.lit(value).cast("double") for name, value in rates.items()}
    )


def sweep_thresholds(
    daily_df: DataFrame,
    ground_truth_df: DataFrame,
    lookbacks: Sequence[int] = SWEEP_LOOKBACKS,
    thresholds: Sequence[Decimal] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute the spike rule's flagged days, precision and recall for every lookback and threshold combination.

    Combinations stay in columns until the final step, so the daily rows are sorted once and never exploded.
    """
    avg_billed = F.col("avg_billed_amount")
    param_grid = {
        f"days_{index}": params
        for index, params in enumerate(product(lookbacks, thresholds))
    }
    baselines_df = daily_df.withColumns(
        {f"baseline_{days}": trailing_mean(avg_billed, days) for days in lookbacks}
    )
    spike_counts_df = baselines_df.groupBy("provider_id").agg(
        *[
            F.count_if(
                is_spike(avg_billed, F.col(f"baseline_{lookback}"), threshold)
            ).alias(name)
            for name, (lookback, threshold) in param_grid.items()
        ]
    )
    rules = [
        (
            [
                F.lit(lookback).alias("lookback"),
                F.lit(threshold).alias("threshold"),
                F.coalesce(F.sum(name), F.lit(0)).alias("spike_days"),
            ],
            F.col(name) > 0,
        )
        for name, (lookback, threshold) in param_grid.items()
    ]
    return _score_rules_by_group(
        _join_ground_truth(spike_counts_df, ground_truth_df).fillna(0), rules
    )


def score_by_volume(
    daily_df: DataFrame, ground_truth_df: DataFrame, bands: Sequence[int] = VOLUME_BANDS
) -> DataFrame:
    """Score the spike rule per band of claims per active day, with ``claims_per_day_from`` as the lower bound.

    One expensive claim is a spike for a low-volume provider, while a few inflated claims barely move the average of
    a high-volume provider. Providers with no clean claims fall in band 0.
    """
    providers_df = daily_df.groupBy("provider_id").agg(
        F.bool_or("is_billing_spike").alias("is_flagged"),
        F.avg("claims_count").alias("claims_per_day"),
    )
    band = F.greatest(
        F.lit(0),
        *[
            F.when(F.col("claims_per_day") >= lower_bound, lower_bound)
            for lower_bound in bands
        ],
    )
    banded_df = _join_ground_truth(providers_df, ground_truth_df).withColumn(
        "claims_per_day_from", band
    )
    return _score_rules_by_group(
        banded_df, [([], F.col("is_flagged"))], per=["claims_per_day_from"]
    )


def compute_detection_delay(silver_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute the spike rule's detection delay and the excess billed for each provider that exceeded catalog prices.

    The delay is measured in days from the first overpriced claim; earlier flags are ignored. ``excess_before_flag``
    is the amount billed above catalog prices before the flag date, or the full excess if no flag followed. Undated
    claims are excluded.
    """
    claim_date = F.col("claim_date")
    excess = F.col("excess_billed")
    amount = F.col("billed_amount")
    max_price = F.col("max_price")
    priced_df = silver_df.join(
        catalog_df.select("procedure_code", max_price), "procedure_code", "left"
    )
    totals_df = aggregate_daily_totals(
        priced_df,
        excess_billed=F.sum(
            F.when(amount > max_price, amount - max_price.try_cast(schemas.TOTAL))
        ),
    )

    def find_first_date(condition: Column) -> Column:
        return F.min(F.when(condition, claim_date)).over(
            Window.partitionBy("provider_id")
        )

    start_date = F.col("first_overpriced_date")
    flag_date = F.col("first_flag_date")
    daily_df = (
        cast_claim_date(
            build_daily_billing(totals_df, "excess_billed").filter(
                claim_date.isNotNull()
            )
        )
        .withColumn("first_overpriced_date", find_first_date(excess.isNotNull()))
        .withColumn(
            "first_flag_date",
            find_first_date(F.col("is_billing_spike") & (claim_date >= start_date)),
        )
    )
    return (
        daily_df.filter(start_date.isNotNull())
        .groupBy("provider_id", start_date, flag_date)
        .agg(
            F.date_diff(flag_date, start_date).alias("delay_days"),
            F.sum(excess).cast(schemas.TOTAL).alias("excess_billed"),
            F.sum(F.when(claim_date >= flag_date, 0).otherwise(excess))
            .cast(schemas.TOTAL)
            .alias("excess_before_flag"),
        )
    )


def get_latest_audit_verdicts(audits_df: DataFrame) -> DataFrame:
    """Return ``audited_on`` and ``is_inflated`` from each claim's latest closed audit."""
    closed_df = audits_df.dropna(subset=["claim_id", "is_inflated"])
    latest_df = closed_df.groupBy("claim_id").agg(
        F.max(F.struct("audited_on", "audit_id", "is_inflated")).alias("last")
    )
    return latest_df.select("claim_id", "last.audited_on", "last.is_inflated")


def score_on_audits(
    silver_df: DataFrame,
    daily_df: DataFrame,
    audits_df: DataFrame,
    catalog_df: DataFrame,
) -> DataFrame:
    """Score four review selection rules against audit verdicts at the claim level.

    ``spike_day`` selects claims on flagged days and ``over_price`` selects those above their procedure's maximum
    price; ``either`` and ``both`` combine the two. The audit sample is biased toward suspicious claims, so the rates
    are useful for comparing rules but don't generalize to all claims.
    """
    spikes_df = cast_claim_date(daily_df.filter("is_billing_spike")).select(
        *DAY_KEY, "is_billing_spike"
    )
    audited_df = (
        silver_df.join(get_latest_audit_verdicts(audits_df), "claim_id")
        .join(
            catalog_df.select("procedure_code", "max_price"), "procedure_code", "left"
        )
        .withColumn("claim_date", utc_date("submitted_at"))
        .join(spikes_df, list(DAY_KEY), "left")
    )
    is_spike_day = F.col("is_billing_spike").isNotNull()
    is_overpriced = F.coalesce(
        F.col("billed_amount") > F.col("max_price"), F.lit(False)
    )
    rule_flags = {
        "spike_day": is_spike_day,
        "over_price": is_overpriced,
        "either": is_spike_day | is_overpriced,
    }
    rule_flags["both"] = is_spike_day & is_overpriced
    labeled_df = audited_df.withColumns(
        {"is_fraud": F.col("is_inflated"), **rule_flags}
    )
    return score_rules(labeled_df, **{name: name for name in rule_flags})


def _join_ground_truth(providers: DataFrame, ground_truth_df: DataFrame) -> DataFrame:
    fraud_labels_df = ground_truth_df.select(
        "provider_id", F.lit(True).alias("is_fraud")
    )
    return providers.join(fraud_labels_df, "provider_id", "full").fillna(False)


def _score_rules_by_group(
    providers: DataFrame,
    rules: Sequence[tuple[list[Column], Column]],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one row of scores per ``per`` group and rule. Each rule is a (label columns, flag) pair."""
    is_fraud = F.col("is_fraud")
    rule_counts = [
        F.struct(
            *labels,
            F.count_if(is_flagged & is_fraud).alias("true_positives"),
            F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
        )
        for labels, is_flagged in rules
    ]
    totals_df = providers.groupBy(*per).agg(
        F.array(*rule_counts).alias("rules"),
        F.count_if(is_fraud).alias("fraudulent"),
        F.count_if(~is_fraud).alias("honest"),
    )
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    scored_df = totals_df.select(
        *per, F.inline("rules"), "fraudulent", "honest"
    ).withColumns(
        {
            "false_negatives": F.col("fraudulent") - true_positives,
            "true_negatives": F.col("honest") - false_positives,
            "precision_rate": safe_divide(
                true_positives, true_positives + false_positives
            ),
            "recall_rate": safe_divide(true_positives, F.col("fraudulent")),
        }
    )
    return scored_df.drop("fraudulent", "honest")
