"""Data quality checks and duplicate reports for the raw claims and the serving input."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.times import parse_time
from claimtide.operators import checks, drift, duplicates, serving, sketches
from claimtide.operators.bronze import with_submitted_date
from claimtide.operators.silver import clean_claims
from claimtide.plans.gates import BRONZE_FRESHNESS, SERVING_FRESHNESS
from claimtide.sources.datasets import Dataset

BRONZE_CHECK_TIMES = tuple(datetime(2026, 4, day, 6, tzinfo=UTC) for day in (1, 2, 3))
SERVING_CHECK_TIMES = tuple(datetime(2026, 1, day, 6, tzinfo=UTC) for day in (1, 3, 5))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each raw claim column, along with blank values that would pass a not-null check."""
    return checks.null_profile(Dataset(spark, data_dir).claims)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider-days duplicated by append loads, with their number of distinct versions."""
    return serving.find_duplicate_provider_days(
        serving.stage_serving_rows(_load_serving_rows(Dataset(spark, data_dir)))
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exported spike flags that aren't true or false, and raw procedure codes missing from the catalog."""
    dataset = Dataset(spark, data_dir)
    flag_check = checks.AcceptedValues(
        "is_billing_spike", ["true", "false"], ignore_case=True
    )
    code_check = checks.Relationship("procedure_code", parent=dataset.catalog)
    invalid_flags = checks.value_counts(
        flag_check.violations(serving.extract_raw_spike_flags(dataset.export_lines)),
        flag_check.column,
    )
    violations = _union_with_labels(
        is_billing_spike=invalid_flags,
        procedure_code=code_check.violations(dataset.claims),
    )
    return violations.toDF("column_name", "bad_value", "row_count")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw rows with a negative amount, and rows with claim and provider ids but a non-positive amount."""
    claims = Dataset(spark, data_dir).claims.select(
        "claim_id", "provider_id", "billed_amount"
    )
    has_ids = "claim_id is not null and provider_id is not null"
    non_negative_check = checks.AcceptedRange("billed_amount", minimum=0)
    positive_check = checks.AcceptedRange(
        "billed_amount", minimum=0, inclusive=False, where=has_ids
    )
    violations = _union_with_labels(
        not_negative=non_negative_check.violations(claims),
        positive=positive_check.violations(claims),
    )
    return violations.toDF("rule_name", *claims.columns)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan keys: serving providers with no clean claim, and corrected claim ids missing from bronze."""
    dataset = Dataset(spark, data_dir)
    provider_check = checks.Relationship(
        "provider_id", parent=clean_claims(dataset.claims, ["provider_id"])
    )
    claim_check = checks.Relationship("claim_id", parent=dataset.claims)
    orphans = _union_with_labels(
        serving_provider=provider_check.violations(_load_serving_rows(dataset)),
        correction_claim=claim_check.violations(dataset.corrections),
    )
    return orphans.toDF("relation_name", "orphan_key", "child_rows")


def check_source_freshness(
    spark: SparkSession,
    data_dir: str,
    bronze_times: Sequence[datetime] = BRONZE_CHECK_TIMES,
    serving_times: Sequence[datetime] = SERVING_CHECK_TIMES,
    bronze_limits: checks.Freshness = BRONZE_FRESHNESS,
    serving_limits: checks.Freshness = SERVING_FRESHNESS,
) -> DataFrame:
    """Report the age and freshness status of the latest raw claim and latest serving date at each check time."""
    dataset = Dataset(spark, data_dir)
    freshness = _union_with_labels(
        bronze=bronze_limits.grade(
            dataset.claims, parse_time(F.col("submitted_at")), bronze_times
        ),
        serving=serving_limits.grade(
            _load_serving_rows(dataset), F.col("claim_date"), serving_times
        ),
    )
    return freshness.withColumnRenamed("label", "source_name")


def check_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's raw row count with its weekday baseline to detect missing or replayed deliveries."""
    return drift.detect_volume_anomalies(
        with_submitted_date(Dataset(spark, data_dir).claims)
    )


def duplicate_claims_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten claim ids with the most raw rows, and the total number of duplicated ids."""
    return duplicates.find_top_duplicates(Dataset(spark, data_dir).claims, top=10)


def duplicate_claim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated claim id with its total and distinct row counts."""
    return duplicates.build_duplicate_report(Dataset(spark, data_dir).claims)


def bronze_duplication_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of raw bronze rows to distinct claims."""
    return duplicates.compute_duplication_factor(Dataset(spark, data_dir).claims)


def approx_duplication_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw row counts and approximate distinct claim counts, per date and overall."""
    return sketches.estimate_daily_duplication(
        with_submitted_date(Dataset(spark, data_dir).claims)
    )


def _load_serving_rows(dataset: Dataset) -> DataFrame:
    return serving.select_loaded_rows(serving.classify_lines(dataset.export_lines))


def _union_with_labels(**dfs_by_label: DataFrame) -> DataFrame:
    """Union two DataFrames by position, prepending each one's keyword name as a ``label`` column."""
    first, second = (
        df.select(F.lit(label).alias("label"), "*")
        for label, df in dfs_by_label.items()
    )
    return first.union(second)
