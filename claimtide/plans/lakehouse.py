"""Full rebuild of silver and gold from bronze."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.times import parse_time
from claimtide.operators import gold, silver
from claimtide.plans.ingest import ingest_files
from claimtide.plans.views import SILVER_VIEW, create_persistent_views
from claimtide.runtime.scratch import materialized
from claimtide.sources.lake import Lake
from claimtide.sources.tables import replace_tables

log = logging.getLogger(__name__)


def create_silver_view(bronze_df: DataFrame) -> DataFrame:
    """Register the clean claims as the temp view ``silver_claims`` and return them."""
    claims_df = silver.clean_claims(bronze_df)
    claims_df.createOrReplaceTempView(SILVER_VIEW)
    return claims_df


def build_gold(
    lake: Lake, bronze_df: DataFrame, set_aside_undated: bool = False
) -> None:
    """Create the silver view and overwrite both gold tables, which share one deduplication of four bronze columns.

    Claims without a parseable timestamp produce daily rows with a null date, which fail the quality checks.
    With ``set_aside_undated``, those claims are quarantined instead.
    """
    create_silver_view(bronze_df)
    create_persistent_views(lake)
    with materialized(
        compute_billing_totals(bronze_df, set_aside_undated)
    ) as totals_df:
        outputs = {}
        if set_aside_undated:
            # An undated claim's latest row has no parseable timestamp, so only those few rows need to be deduplicated.
            candidates_df = silver.clean_claims(
                bronze_df.filter(parse_time(F.col("submitted_at")).isNull())
            )
            outputs[lake.undated_claims] = candidates_df.join(
                totals_df.select("claim_id").dropna(), "claim_id", "left_semi"
            )
            totals_df = totals_df.filter(F.col("claim_date").isNotNull())
        outputs |= {
            lake.providers: gold.build_provider_dimension(totals_df),
            lake.daily: gold.build_daily_billing(totals_df),
        }
        row_counts = replace_tables(outputs)
    for table, row_count in row_counts.items():
        log.info("Rebuilt %s with %d rows", table.path, row_count)


def compute_billing_totals(bronze_df: DataFrame, undated_apart: bool) -> DataFrame:
    """Aggregate clean claims into daily totals. With ``undated_apart``, each undated claim keeps its own row and id."""
    claims_df = silver.clean_claims(bronze_df, ["claim_id", *silver.BILLING_COLUMNS])
    undated_id = F.when(F.col("submitted_at").isNull(), F.col("claim_id")).alias(
        "claim_id"
    )
    return (
        gold.aggregate_daily_totals(claims_df, undated_id)
        if undated_apart
        else gold.aggregate_daily_totals(claims_df)
    )


def ingest_and_build(lake: Lake, source: str) -> None:
    """Append newly landed claim files to bronze, then rebuild silver and gold from all of bronze."""
    ingest_files(source, lake.bronze)
    build_gold(lake, lake.bronze.read())


def quarantine_rejected(lake: Lake, bronze_with_lineage_df: DataFrame) -> int:
    """Overwrite the quarantine table with the bronze rows excluded from silver and return the row count."""
    return lake.rejected_claims.overwrite(
        silver.find_rejected_rows(bronze_with_lineage_df)
    )
