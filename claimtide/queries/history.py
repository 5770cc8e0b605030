"""Queries for bronze corrections, time travel and audit history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.times import utc_date
from claimtide.operators.bronze import with_submitted_date
from claimtide.operators.changes import build_change_report
from claimtide.operators.corrections import compute_claim_changes, compute_flag_changes
from claimtide.operators.gold import aggregate_daily_totals
from claimtide.operators.silver import BILLING_COLUMNS, clean_claims
from claimtide.plans import incremental
from claimtide.plans.corrections import (
    apply_corrections,
    read_correction_history,
    run_correction_walkthrough,
)
from claimtide.runtime.literals import create_literal_df
from claimtide.runtime.parallel import run_concurrently
from claimtide.runtime.scratch import new_workspace_path
from claimtide.sources.bronze_table import BronzeTable
from claimtide.sources.datasets import Dataset
from claimtide.sources.lake import Lake

AUDITED_VERSION = 2
AUDITED_TIMESTAMP = datetime(2026, 4, 4, 12, tzinfo=UTC)

_WALKTHROUGH_SCHEMA = schemas.columns(
    version_no=schemas.COUNT,
    operation=schemas.TEXT,
    committed_at=schemas.TIMESTAMP,
    row_count=schemas.COUNT,
    claim_id=schemas.TEXT,
    claim_rows=schemas.COUNT,
    billed_amount=schemas.REAL,
)


def bronze_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after all corrections, with the last commit that matched each row."""
    return (
        _build_corrected_table(spark, data_dir)
        .read_traced()
        .select(*schemas.CLAIM.names, "last_version")
    )


def bronze_as_of_version(
    spark: SparkSession, data_dir: str, version: int = AUDITED_VERSION
) -> DataFrame:
    """Read the corrected table as of ``version``, capped at the latest version."""
    table = _build_corrected_table(spark, data_dir)
    return table.read_traced(min(version, table.latest().version_no)).select(
        *schemas.CLAIM.names, "last_version"
    )


def bronze_as_of_time(
    spark: SparkSession, data_dir: str, moment: datetime = AUDITED_TIMESTAMP
) -> DataFrame:
    """Read the corrected table as of the timestamp ``moment``, with the corresponding version number."""
    table = _build_corrected_table(spark, data_dir)
    version = table.version_at(moment)
    return table.read(version).select(
        *schemas.CLAIM.names, F.lit(version).cast("long").alias("version_no")
    )


def bronze_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected table's commits in order, with matched and changed row counts."""
    return read_correction_history(_build_corrected_table(spark, data_dir)).drop(
        "restored_version"
    )


def bronze_version_diff(
    spark: SparkSession,
    data_dir: str,
    old_version: int = 0,
    new_version: int | None = None,
) -> DataFrame:
    """Return rows whose amount differs between two versions, by default the first and the latest."""
    table = _build_corrected_table(spark, data_dir)
    return table.amount_changes(
        old_version, table.latest().version_no if new_version is None else new_version
    )


def bronze_restore_version(
    spark: SparkSession, data_dir: str, version: int = AUDITED_VERSION
) -> DataFrame:
    """Commit and roll back the day of corrections after ``version``, apply the remaining days, and return bronze."""
    requests = Dataset(spark, data_dir).corrections
    correction_date = utc_date("corrected_at")
    days = [
        date
        for (date,) in requests.select(correction_date.alias("day"))
        .distinct()
        .orderBy("day")
        .head(version + 1)
    ]
    table = _build_corrected_table(
        spark, data_dir, requests.filter(correction_date.isin(days))
    )
    if len(days) > version:
        table.restore(version)
        apply_corrections(table, requests)
    latest_version = F.lit(table.latest().version_no).cast("long").alias("version_no")
    return table.read_traced().select(
        *schemas.CLAIM.names, "last_version", latest_version
    )


def bronze_correction_walkthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct one claim from the landing files and read it from the table versions before and after the change."""
    lake = Lake.fresh(spark)
    summary = run_correction_walkthrough(
        Dataset(spark, data_dir).landing_dump(lake.path("landing")), lake.walkthrough
    )
    versions = [
        {**version, "claim_id": summary["claim_id"]} for version in summary["history"]
    ]
    return create_literal_df(spark, versions, _WALKTHROUGH_SCHEMA)


def correction_flag_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spike flags that the corrections would set or clear, without applying the corrections."""
    data = Dataset(spark, data_dir)
    totals = aggregate_daily_totals(clean_claims(data.claims, BILLING_COLUMNS))
    return compute_flag_changes(
        totals, compute_claim_changes(data.traced_claims, data.corrections)
    )


def gold_correction_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate corrections to merged silver and daily billing; return inserted, updated and deleted provider-days."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)

    def correct_bronze() -> None:
        lake.bronze.overwrite(with_submitted_date(data.claims))
        apply_corrections(lake.bronze, data.corrections)

    run_concurrently(
        spark,
        correct_bronze,
        lambda: incremental.initialize_missing_tables(lake, data.claims),
    )
    incremental.propagate_corrections(lake)
    incremental.refresh_daily(lake)
    return build_change_report(
        lake.merged_daily.changes(after=0), schemas.DAILY_BILLING.names
    )


def _build_corrected_table(
    spark: SparkSession, data_dir: str, requests: DataFrame | None = None
) -> BronzeTable:
    """Write all claims as version 0, then commit each day's corrections as a new version."""
    data = Dataset(spark, data_dir)
    table = BronzeTable(spark, new_workspace_path(spark), partitioned=False)
    table.overwrite(with_submitted_date(data.claims))
    apply_corrections(
        table, data.corrections if requests is None else requests, backdated=True
    )
    return table
