"""Incremental updates of silver and daily billing, using merges instead of full rebuilds.

Each batch is upserted into silver, and silver's changes are propagated to daily billing. Both tables are bucketed, so a
merge's shuffle and write volume scales with the batch size, not the table size.
"""

import logging

from pyspark.sql import DataFrame

from claimtide import schemas
from claimtide.operators import gold, increments, silver
from claimtide.runtime.scratch import materialized
from claimtide.sources.lake import Lake

log = logging.getLogger(__name__)


def initialize_silver(lake: Lake, bronze_df: DataFrame) -> None:
    """Initialize the silver table from all of bronze, with a single shuffle directly into the table's buckets."""
    table = lake.merged_silver
    num_buckets = table.buckets_for(bronze_df.count())
    table.start(
        increments.build_silver_state(
            silver.repartition_by_claim(bronze_df, num_buckets)
        ),
        buckets=num_buckets,
    )


def read_silver(lake: Lake) -> DataFrame:
    """Read the claims from the merged silver table."""
    return lake.merged_silver.read().select(schemas.SILVER.names)


def merge_into_silver(lake: Lake, raw_df: DataFrame, corrected_in: int = 0) -> int:
    """Upsert new raw rows into silver by precedence and return the number of changed claims.

    The merge is idempotent, and the resulting table doesn't depend on batch boundaries or arrival order.
    """
    table = lake.merged_silver
    with materialized(
        increments.build_silver_state(raw_df, corrected_in)
    ) as incoming_df:
        changed_count = table.merge(
            increments.select_rows_to_upsert(
                table.states(among=incoming_df), incoming_df
            )
        )
    log.info("Merged %d claims into %s", changed_count, table.path)
    return changed_count


def propagate_corrections(lake: Lake) -> int:
    """Reprocess claims corrected in bronze since the last call and return the number changed in silver.

    A corrected claim is then replaced only by a row with a later timestamp or another correction, not by a redelivery.
    """
    checkpoint_folder = lake.merged_silver.folder / "_followed"
    processed_version = max(
        (
            int(name.removeprefix("version-"))
            for name in checkpoint_folder.names("version-")
        ),
        default=0,
    )
    latest_version = max(
        (
            version.version_no
            for version in lake.bronze.versions()
            if version.rows_matched
        ),
        default=0,
    )
    if latest_version <= processed_version:
        return 0
    changed_count = merge_into_silver(
        lake,
        lake.bronze.corrected_claims(after=processed_version),
        corrected_in=latest_version,
    )
    checkpoint_folder.create_text(f"version-{latest_version}", "")
    return changed_count


def initialize_daily(lake: Lake) -> None:
    """Initialize the daily billing table from the full silver table."""
    table = lake.merged_daily
    claims_df = read_silver(lake)
    num_buckets = table.buckets_for(lake.merged_silver.stored_rows())
    # Repartition by provider once, for both the baseline windows and the bucketed write.
    totals_df = gold.aggregate_daily_totals(claims_df).repartition(
        num_buckets, "provider_id"
    )
    table.start(
        increments.build_daily_state(totals_df),
        lake.merged_silver.last_merge(),
        num_buckets,
    )


def initialize_missing_tables(lake: Lake, bronze_df: DataFrame) -> None:
    """Initialize the silver and daily billing tables if they don't exist yet."""
    if not lake.merged_silver.exists():
        initialize_silver(lake, bronze_df)
    if not lake.merged_daily.exists():
        initialize_daily(lake)


def refresh_daily(lake: Lake) -> int:
    """Apply pending silver changes to daily billing and return the number of changed provider-days.

    Each daily billing merge reuses the number of the last silver merge it includes. Changes are therefore applied
    exactly once, even if a job fails between the silver merge and this refresh.
    """
    table = lake.merged_daily
    processed_merge = table.last_merge()
    latest_merge = lake.merged_silver.last_merge()
    if processed_merge == latest_merge:
        return 0
    with materialized(
        increments.compute_daily_deltas(
            lake.merged_silver.changes(processed_merge, latest_merge)
        )
    ) as deltas_df:
        restated_df = increments.apply_daily_deltas(
            table.read(among=deltas_df), deltas_df
        )
        changed_count = table.merge(
            increments.select_daily_updates(restated_df), latest_merge
        )
    log.info("Restated %d provider-days in %s", changed_count, table.path)
    return changed_count
