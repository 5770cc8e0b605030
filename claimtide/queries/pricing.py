"""Procedure pricing and provider profile queries."""

from pyspark.sql import DataFrame, SparkSession

from claimtide.operators import drift, pricing, sketches
from claimtide.operators.silver import PRICING_COLUMNS, clean_claims
from claimtide.sources.datasets import Dataset


def claims_over_procedure_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims billed above the catalog's maximum price for their procedure."""
    return pricing.find_overpriced_claims(
        _load_priced_claims(spark, data_dir), Dataset(spark, data_dir).catalog
    )


def overbilling_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by the amount billed above catalog prices, with the cumulative share of the total."""
    return pricing.overbilling_exposure(
        _load_priced_claims(spark, data_dir), Dataset(spark, data_dir).catalog
    )


def provider_procedure_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's procedure mix, comparing its mean prices with those of all other providers."""
    return pricing.compute_procedure_mix(_load_priced_claims(spark, data_dir))


def procedure_price_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each procedure's highest plausible price by trimming outliers from its claims."""
    return pricing.compute_price_ceilings(_load_priced_claims(spark, data_dir))


def procedure_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month price drift per procedure and flag statistically significant shifts."""
    return drift.detect_price_drift(
        _load_priced_claims(spark, data_dir), Dataset(spark, data_dir).catalog
    )


def approx_procedure_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p95 and p99 billed amount for each procedure."""
    return sketches.estimate_price_quantiles(_load_priced_claims(spark, data_dir))


def approx_provider_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's claim count and approximate distinct patient count."""
    return sketches.estimate_patients_per_provider(
        clean_claims(Dataset(spark, data_dir).claims, ["provider_id", "patient_id"])
    )


def _load_priced_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_claims(Dataset(spark, data_dir).claims, PRICING_COLUMNS)
