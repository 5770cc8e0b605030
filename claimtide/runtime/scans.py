"""File scan metrics collected from a query's executed plan."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScanMetrics:
    """The number of files, bytes and rows a query scanned, and the number of rows that matched it."""

    files_read: int
    bytes_read: int
    rows_read: int
    rows_matched: int


def measure_scan(df: DataFrame) -> ScanMetrics:
    """Read all columns of ``df`` and return its file scan metrics."""
    agg_df = df.agg(F.count("*"), F.max(F.xxhash64(*df.columns)))
    ((rows_matched, _),) = agg_df.collect()
    node_metrics = [node.metrics() for node in iter_plan_nodes(agg_df)]

    def sum_scan_metric(metric_name: str) -> int:
        return sum(
            metrics.apply(metric_name).value()
            for metrics in node_metrics
            if metrics.contains("numFiles")
        )

    return ScanMetrics(
        sum_scan_metric("numFiles"),
        sum_scan_metric("filesSize"),
        sum_scan_metric("numOutputRows"),
        rows_matched,
    )


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Iterate over the physical plan nodes of ``df``, including those nested in AQE query stages."""
    return _walk_plan(df._jdf.queryExecution().executedPlan())


def _walk_plan(plan) -> Iterator:
    yield plan
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))
