"""Model evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCORE_BINS = 10_000


def roc_auc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve, or ``None`` unless both classes are present.

    Scores lie in [0, 1] and are aggregated into 10,000 bins, so only the histogram is collected to the driver.
    """
    label = F.col(label_col)
    histogram = df.groupBy(F.floor(F.col(score_col) * _SCORE_BINS)).agg(
        F.count_if(label), F.count_if(~label)
    )
    u_statistic = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        u_statistic += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    return u_statistic / (positives * negatives) if positives and negatives else None


def median_absolute_error(
    df: DataFrame, prediction_col: str, label_col: str
) -> float | None:
    """Return the approximate median absolute error between two columns, or ``None`` for empty input."""
    return df.agg(
        F.percentile_approx(F.abs(F.col(prediction_col) - F.col(label_col)), 0.5)
    ).first()[0]
