"""Apply billed amount corrections to bronze as auditable table versions."""

import json
import logging
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.times import utc_date
from claimtide.operators import bronze
from claimtide.runtime.literals import create_literal_df
from claimtide.runtime.scratch import materialized
from claimtide.sources.bronze_table import BronzeTable
from claimtide.sources.line_files import read_lines

log = logging.getLogger(__name__)

# Corrected amount for the single claim that the walkthrough updates.
WALKTHROUGH_AMOUNT = 275.00

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_HISTORY_SCHEMA = schemas.columns(
    version_no=schemas.COUNT,
    operation=schemas.TEXT,
    committed_at=schemas.TIMESTAMP,
    corrections=schemas.COUNT,
    rows_matched=schemas.COUNT,
    rows_changed=schemas.COUNT,
    table_rows=schemas.COUNT,
    restored_version=schemas.COUNT,
)


def apply_corrections(
    table: BronzeTable, requests_df: DataFrame, backdated: bool = False
) -> int:
    """Commit one version per UTC day of corrections, in date order, and return the number of versions.

    Idempotent: the table records applied requests and their ids are skipped, even after a rollback. Late-arriving
    requests still get a version. Versions are timestamped with the current time. For backfills, ``backdated`` uses the
    timestamp of each day's last request instead, but never one earlier than the previous version's.
    """
    correction_date = utc_date("corrected_at")
    with materialized(
        requests_df.join(table.applied_requests(), "correction_id", "left_anti")
    ) as pending_df:
        # Collects only one row per day with pending requests.
        if not (
            pending_days := sorted(
                pending_df.groupBy(correction_date)
                .agg(F.unix_micros(F.max("corrected_at")))
                .collect()
            )
        ):
            return 0
        commit_times = [
            (
                _EPOCH + timedelta(microseconds=latest_micros)
                if backdated
                else datetime.now(UTC)
            )
            for _, latest_micros in pending_days
        ]
        batch_index = (
            F.array_position(F.lit([date for date, _ in pending_days]), correction_date)
            - 1
        )
        versions = table.correct(
            pending_df.withColumn("batch", batch_index), commit_times
        )
    for version in versions:
        log.info(
            "Version %d: %d corrections changed %d rows",
            version.version_no,
            version.corrections,
            version.rows_changed,
        )
    return len(versions)


def read_correction_history(table: BronzeTable) -> DataFrame:
    """Return the table's version history in order, reading only the commit markers."""
    return create_literal_df(
        table.spark, [asdict(version) for version in table.versions()], _HISTORY_SCHEMA
    )


def run_correction_walkthrough(
    source: str, table: BronzeTable, amount: float = WALKTHROUGH_AMOUNT
) -> dict:
    """Load claim files, correct one claim, and read both versions back to show that the original is unchanged.

    The claim with the smallest non-empty id is corrected. The summary is logged as JSON and returned.
    """
    table.overwrite(bronze.rows_from_lines(read_lines(table.spark, source)))
    claim_id = (
        table.read().filter(F.col("claim_id") != "").agg(F.min("claim_id")).first()[0]
    )
    request = {
        "correction_id": 1,
        "claim_id": claim_id,
        "billed_amount": amount,
        "corrected_at": datetime.now(UTC),
    }
    apply_corrections(
        table, create_literal_df(table.spark, [request], schemas.CORRECTION)
    )
    load_commit, update_commit = table.versions()

    def summarize_version(version: int) -> DataFrame:
        is_target_claim = F.col("claim_id") == F.lit(claim_id)
        return table.read(version).agg(
            F.lit(version).alias("version_no"),
            F.count("*").alias("row_count"),
            F.count_if(is_target_claim).alias("claim_rows"),
            F.max(F.when(is_target_claim, F.col("billed_amount"))).alias(
                "billed_amount"
            ),
        )

    old_stats, new_stats = sorted(
        summarize_version(load_commit.version_no)
        .union(summarize_version(update_commit.version_no))
        .collect()
    )
    summary = {
        "row_count": new_stats.row_count,
        "claim_id": claim_id,
        "old_billed_amount": old_stats.billed_amount,
        "new_billed_amount": new_stats.billed_amount,
        "history": [
            {
                **stats.asDict(),
                "operation": commit.operation,
                "committed_at": commit.written_at,
            }
            for commit, stats in ((load_commit, old_stats), (update_commit, new_stats))
        ],
        "table_location": table.path,
        "log_files": table.marker_names(),
    }
    log.info("%s", json.dumps(summary))
    return summary
