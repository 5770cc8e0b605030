"""Predict a claim's expected billed amount from historical claims.

The prediction is the median amount for the claim's procedure. Unseen procedures fall back to the provider's
median, since specialty is informative about price, and then to the global median. Medians are robust to the
inflated claims that the model is meant to detect.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtide.models.metrics import median_absolute_error
from claimtide.operators.joins import skew_aware_join
from claimtide.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Log-scale histogram bins are 0.5% wide, so fewer than 4,000 cover the full range of amounts.
_STEPS_PER_LOG_UNIT = 200


def predict_expected_amounts(silver: DataFrame, predict_from: datetime) -> DataFrame:
    """Predict ``expected_amount`` for claims with an amount on or after ``predict_from``, training on earlier ones.

    Logs the median absolute error of the predictions.
    """
    claims = materialize(silver.dropna(subset=["submitted_at", "billed_amount"]))
    is_holdout = F.col("submitted_at") >= F.lit(predict_from)
    predictions = predict(
        claims.filter(is_holdout), materialize(fit(claims.filter(~is_holdout)))
    )
    error = median_absolute_error(predictions, "expected_amount", "billed_amount")
    log.info(
        "Expected amounts: median absolute error %s on the claims from %s on",
        error,
        predict_from,
    )
    return predictions.select(
        "claim_id", "provider_id", "procedure_code", "billed_amount", "expected_amount"
    )


def fit(training: DataFrame) -> DataFrame:
    """Compute the ``median`` billed amount per ``level`` and ``key``.

    Medians come from histograms with exact counts. Unlike a quantile sketch, this is independent of row order,
    and it never collects a group's amounts.
    """
    level_keys = [
        F.struct(F.lit(level).alias("level"), key.alias("key"))
        for level, key in _fallback_levels().items()
    ]
    histograms = (
        training.select(F.inline(F.array(*level_keys)), "billed_amount")
        .filter(F.col("key").isNotNull())
        .groupBy(
            "level",
            "key",
            F.floor(F.log1p("billed_amount") * _STEPS_PER_LOG_UNIT).alias("step"),
        )
        .agg(F.count("*").alias("claims"), F.min("billed_amount").alias("amount"))
    )
    window = Window.partitionBy("level", "key")
    reaches_median = F.sum("claims").over(window.orderBy("step")) * 2 >= F.sum(
        "claims"
    ).over(window)
    upper_half = histograms.withColumn("past_half", reaches_median).filter("past_half")
    return upper_half.groupBy("level", "key").agg(
        F.min("amount").cast("double").alias("median")
    )


def predict(claims: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_amount``: the median from the most specific matching level, or 0 if none matches."""
    joined = claims
    level_counts = dict(model.groupBy("level").count().collect())
    for level in ("procedure", "provider"):
        medians = model.filter(F.col("level") == level).select(
            "key", F.col("median").alias(level)
        )
        keyed = joined.withColumn("key", _fallback_levels()[level])
        num_keys = level_counts.get(level, 0)
        claim_hash = F.xxhash64("claim_id")
        joined = skew_aware_join(
            keyed, medians, "key", "left", at_most=num_keys, position=claim_hash
        )
    global_median = model.filter("level = 'all'").agg(F.max("median")).scalar()
    expected = F.coalesce("procedure", "provider", global_median, F.lit(0.0))
    return joined.select(*claims.columns, expected.alias("expected_amount"))


def _fallback_levels() -> dict[str, Column]:
    # Normalize case and whitespace so that variants of a procedure code share a key.
    code = F.upper(F.regexp_replace("procedure_code", r"[\s ]", ""))
    return {
        "procedure": F.nullif(code, F.lit("")),
        "provider": F.col("provider_id"),
        "all": F.lit(""),
    }
