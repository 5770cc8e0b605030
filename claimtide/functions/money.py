"""Exact arithmetic on billed amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimtide import schemas

# A day is a spike when its average billed amount exceeds this multiple of the baseline.
SPIKE_THRESHOLD = Decimal(3)


def mean_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half up to six decimal places, or null if ``count`` is 0.

    Avoids ``avg`` because Catalyst evaluates it in floating point for low-precision decimals such as amounts,
    so a mean that falls exactly on a rounding tie can be rounded down.
    """
    return F.try_divide(total.cast(schemas.TOTAL), count).cast(schemas.AVERAGE)


def is_spike(
    value: Column, baseline: Column, threshold: Decimal = SPIKE_THRESHOLD
) -> Column:
    """Return whether ``value`` is strictly greater than ``threshold`` times a positive baseline; never null."""
    return F.coalesce(
        (baseline > 0) & (value > baseline * F.lit(threshold)), F.lit(False)
    )


def spike_ratio(average: Column, baseline: Column) -> Column:
    """Return ``average / baseline`` rounded to two decimal places; null unless the baseline is positive."""
    return F.when(baseline > 0, F.try_divide(average, baseline).cast(schemas.RATIO))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exceeds_limit(raw_amount: Column, limit: Column | float) -> Column:
    """Return whether a raw amount exceeds ``limit``. Excludes NaN, which Spark orders above every number."""
    return (raw_amount > limit) & ~F.isnan(raw_amount)
