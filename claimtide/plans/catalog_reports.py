"""Reports on a lake's catalog objects, read by name in a separate session as an external job would read them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.plans.views import SILVER_VIEW, STAGING_VIEW
from claimtide.sources.catalog_tables import get_table_location
from claimtide.sources.lake import BRONZE, Lake

# Report label -> (base table or view name, amount column).
_CATALOG_OBJECTS = {
    "bronze": (BRONZE, None),
    "silver": (SILVER_VIEW, "billed_amount"),
    "providers": ("dim_providers", "total_billed"),
    "daily": ("provider_daily_billing", "total_billed"),
    "serving": ("served_daily_billing", "total_billed"),
    "staging": (STAGING_VIEW, "total_billed"),
    "mart": ("fraud_signal_mart", "total_billed"),
}


def build_inventory_report(lake: Lake) -> DataFrame:
    """Report row counts, total billed and spikes for the daily job's tables and views. Tables are also counted by path."""
    session = lake.spark.newSession()
    null_literal = F.lit(None)

    def summarize_object(
        label: str, base_name: str, amount_column: str | None
    ) -> DataFrame:
        name = lake.catalog_name(base_name)
        df = session.table(name)
        is_view = session.catalog.getTable(name).tableType == "VIEW"
        count_by_path = (
            None
            if is_view
            else session.read.schema(df.schema)
            .parquet(get_table_location(session, name))
            .count()
        )
        spike_count = (
            F.count_if("is_billing_spike")
            if "is_billing_spike" in df.columns
            else null_literal
        )
        return df.agg(
            F.lit(label).alias("object_name"),
            F.lit("view" if is_view else "table").alias("object_type"),
            F.count("*").alias("row_count"),
            F.lit(count_by_path).cast(schemas.COUNT).alias("rows_by_path"),
            (F.sum(amount_column) if amount_column else null_literal)
            .cast(schemas.GRAND_TOTAL)
            .alias("total_billed"),
            spike_count.cast(schemas.COUNT).alias("spike_rows"),
        )

    return reduce(
        DataFrame.union,
        (summarize_object(label, *spec) for label, spec in _CATALOG_OBJECTS.items()),
    )


def build_backlog_report(lake: Lake) -> DataFrame:
    """Reconcile each layer's live view with the table last built from it, and flag stale providers."""
    session = lake.spark.newSession()

    def read_metrics(
        layer: str, label: str, is_view: bool, count_expr: str = "1"
    ) -> DataFrame:
        base_name, amount_column = _CATALOG_OBJECTS[label]
        tags = F.lit(layer).alias("layer"), F.lit(is_view).alias("is_view")
        metrics = F.expr(count_expr).alias("rows"), F.col(amount_column).alias("billed")
        return session.table(lake.catalog_name(base_name)).select(
            "provider_id", *tags, *metrics
        )

    metric_dfs = [
        read_metrics("lakehouse", "silver", is_view=True),
        read_metrics(
            "lakehouse", "providers", is_view=False, count_expr="total_claims"
        ),
        read_metrics("serving", "staging", is_view=True),
        read_metrics("serving", "mart", is_view=False),
    ]
    source_filters = {"view": F.col("is_view"), "built": ~F.col("is_view")}
    comparison_df = (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("layer", "provider_id")
        .agg(
            *[
                F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(
                    f"{name}_count"
                )
                for name, condition in source_filters.items()
            ],
            *[
                F.sum(F.when(condition, F.col("billed"))).alias(f"{name}_billed")
                for name, condition in source_filters.items()
            ],
        )
    )
    return comparison_df.withColumn(
        "is_stale",
        F.expr("view_count != built_count or not view_billed <=> built_billed"),
    )
