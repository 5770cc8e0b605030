"""Data quality checks for the stored tables, and the quality gate that enforces them."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from claimtide.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Freshness,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from claimtide.sources.lake import Lake

BRONZE_FRESHNESS = Freshness(warn_after_hours=24, error_after_hours=48)
SERVING_FRESHNESS = Freshness(warn_after_hours=48, error_after_hours=96)


class ChecksFailed(RuntimeError):
    """Raised when checks in a suite fail; ``failed`` holds their report rows."""

    def __init__(self, failed_checks: list[Row]):
        super().__init__(
            ", ".join(
                f"{row.check_name} on {row.column_name}: {row.failures}"
                for row in failed_checks
            )
        )
        self.failed = failed_checks


def check_gold(lake: Lake) -> DataFrame:
    """Run the seven checks on the two stored gold tables and return the report."""
    providers_df = lake.providers.read()
    provider_checks = [
        Unique("provider_id"),
        NotNull("provider_id"),
        AcceptedRange("total_billed", minimum=0),
    ]
    daily_checks = [
        NotNull("provider_id"),
        Relationship("provider_id", parent=providers_df),
        NotNull("claim_date"),
        AcceptedValues("is_billing_spike", [True, False]),
    ]
    provider_report_df = run_checks(providers_df, provider_checks).select(
        F.lit("dim_providers").alias("model_name"), "*"
    )
    daily_report_df = run_checks(lake.daily.read(), daily_checks).select(
        F.lit("provider_daily_billing"), "*"
    )
    return provider_report_df.union(daily_report_df).drop("rows_checked")


def check_mart(lake: Lake) -> DataFrame:
    """Run the four checks on the stored fraud mart and return the report."""
    checks = [
        NotNull("provider_id"),
        NotNull("claim_date"),
        AcceptedValues("is_billing_spike", [True, False]),
        AcceptedRange("spike_ratio", minimum=0, where="spike_ratio is not null"),
    ]
    return run_checks(lake.mart.read(), checks)


def require_passed(report_df: DataFrame) -> None:
    """Raise :class:`ChecksFailed` if any check in the report has failures."""
    if failed_checks := report_df.filter("failures > 0").collect():
        raise ChecksFailed(failed_checks)
