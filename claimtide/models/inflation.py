"""Classifier for inflated claims, trained on audit verdicts.

The model is a logistic regression on the amount's position in the procedure's price range and on the provider's
overall and same-day overbilling rates. No feature is derived from the labels.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.functions.money import safe_divide
from claimtide.functions.times import utc_date
from claimtide.models.metrics import roc_auc
from claimtide.operators.evaluation import get_latest_audit_verdicts
from claimtide.operators.joins import lookup_join
from claimtide.runtime.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("over_price", "unpriced", "range_position", "provider_rate", "day_rate")

# Each feature is either binary or quantized to eleven levels in [0, 1].
_FEATURE_STEPS = 10

# Groups a provider's undated claims into a single day, using a value outside the valid date range.
_NULL_DATE_SENTINEL = -(2**31)


def score_claims(
    silver: DataFrame, audits: DataFrame, catalog: DataFrame, test_from: date
) -> DataFrame:
    """Return every claim with its ``split``, audit verdict and an ``inflation_score`` in [0, 1].

    Trains on verdicts dated before ``test_from``. The rest are held out for evaluation, and their ROC AUC is logged.
    """
    audited_on = F.col("audited_on")
    split = (
        F.when(audited_on < F.lit(test_from), "train")
        .when(audited_on.isNotNull(), "test")
        .otherwise("unlabelled")
    )
    # Silver is already partitioned by claim ID, so join the verdicts before the next shuffle.
    labelled = silver.join(
        get_latest_audit_verdicts(audits), "claim_id", "left"
    ).withColumn("split", split)
    claims = materialize(_join_price_ranges(labelled, catalog))
    overbilling_stats = materialize(_compute_overbilling_stats(claims))

    audited = materialize(
        _with_features(claims.filter(F.col("split") != "unlabelled"), overbilling_stats)
    )
    score = fit(audited.filter(F.col("split") == "train")).alias("inflation_score")
    held_out = audited.filter(F.col("split") == "test").select(score, "is_inflated")
    auc = roc_auc(held_out, "inflation_score", "is_inflated")
    log.info("Inflation model: ROC AUC %s on the verdicts from %s on", auc, test_from)
    return _with_features(claims, overbilling_stats).select(
        "claim_id", "split", "is_inflated", score
    )


def fit(training: DataFrame) -> Column:
    """Train on labelled features and return the score as a column expression.

    The features are quantized, so a training set of any size aggregates to a few thousand rows with exact counts.
    Fitting on these weighted rows in a fixed order is cheap and deterministic.
    """
    weighted_rows = training.groupBy(
        *FEATURES, F.col("is_inflated").cast("double").alias("label")
    ).count()
    weighted_rows = (
        weighted_rows.repartition(1).sortWithinPartitions(*FEATURES, "label").persist()
    )
    try:
        if weighted_rows.agg(F.count_distinct("label")).first()[0] < 2:
            log.warning(
                "Inflation model: the training verdicts don't hold both outcomes; scoring by price alone"
            )
            return (F.col("over_price") * 2 + F.col("provider_rate")) / 3
        examples = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(weighted_rows)
        model = LogisticRegression(weightCol="count", regParam=0.005, tol=1e-4).fit(
            examples
        )
    finally:
        weighted_rows.unpersist()
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _join_price_ranges(labelled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each claim with its procedure's price range. ``is_over`` is null for a null amount or unknown code."""
    amount = F.col("billed_amount")
    low = F.col("min_price")
    high = F.col("max_price")
    return labelled.join(
        catalog.select("procedure_code", low, high), "procedure_code", "left"
    ).select(
        "claim_id",
        "split",
        "is_inflated",
        "provider_id",
        F.coalesce(
            F.unix_date(utc_date("submitted_at")), F.lit(_NULL_DATE_SENTINEL)
        ).alias("day"),
        (amount > high).cast("int").alias("is_over"),
        _quantize(safe_divide(amount - low, high - low)).alias("range_position"),
    )


def _compute_overbilling_stats(claims: DataFrame) -> DataFrame:
    """Count priced and overbilled claims per provider-day, and add each provider's totals."""
    daily_counts = claims.groupBy("provider_id", "day").agg(
        F.sum("is_over").alias("day_over"), F.count("is_over").alias("day_priced")
    )
    window = Window.partitionBy("provider_id")
    return daily_counts.withColumns(
        {
            f"provider_{name}": F.sum(f"day_{name}").over(window)
            for name in ("over", "priced")
        }
    )


def _with_features(claims: DataFrame, overbilling_stats: DataFrame) -> DataFrame:
    """Return the claims with the model's feature columns, which are never null."""
    is_over = F.col("is_over")

    def leave_one_out_rate(scope: str) -> Column:
        other_count = F.col(f"{scope}_priced") - is_over.isNotNull().cast("int")
        return safe_divide(
            F.col(f"{scope}_over") - F.coalesce(is_over, F.lit(0)), other_count
        )

    # Force a sort-merge join: the stats grow with the claims, but are so small on disk that Spark would broadcast
    # millions of rows.
    return lookup_join(
        claims, overbilling_stats.hint("merge"), ["provider_id", "day"]
    ).select(
        "claim_id",
        "split",
        "is_inflated",
        F.coalesce(is_over, F.lit(0)).cast("double").alias("over_price"),
        is_over.isNull().cast("double").alias("unpriced"),
        "range_position",
        _quantize(F.sqrt(leave_one_out_rate("provider"))).alias("provider_rate"),
        _quantize(leave_one_out_rate("day")).alias("day_rate"),
    )


def _quantize(value: Column) -> Column:
    """Clamp ``value`` to [0, 1] and round it to the nearest quantization level. Null becomes 0."""
    return (
        F.rint(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * _FEATURE_STEPS)
        / _FEATURE_STEPS
    )
