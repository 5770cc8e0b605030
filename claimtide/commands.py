"""CLI commands. Each public function is a subcommand, and its parameters define the command's options."""

import json
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Annotated, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.times import parse_time
from claimtide.operators.bronze import rows_from_lines
from claimtide.operators.duplicates import find_top_duplicates
from claimtide.operators.layout import describe_partitions
from claimtide.plans import (
    catalog_reports,
    corrections,
    gates,
    incremental,
    lakehouse,
    maintenance,
    serving,
)
from claimtide.plans.daily import require_success, run_daily, build_stage_report
from claimtide.plans.ingest import ingest_conforming_files, ingest_files, publish_files
from claimtide.plans.views import register_views
from claimtide.queries.catalog import discover_queries
from claimtide.sources.bronze_table import BronzeTable
from claimtide.sources.catalog_tables import save
from claimtide.sources.lake import Lake
from claimtide.sources.line_files import read_lines
from claimtide.sources.synthetic import (
    PopulationConfig,
    generate_claims,
    procedure_catalog,
)
from claimtide.sources.topics import open_topic
from claimtide.streaming import autoload, billing, claims, repeats, watches
from claimtide.streaming.batches import DEFAULT_INTERVAL, UNTIL_DRAINED

ClaimFiles = Annotated[str, "a JSON-lines claim file, or a folder of them"]
ExportFiles = Annotated[str, "a CSV export file, plain or gzip, or a folder of them"]
TopicAddress = Annotated[
    str, "kafka://host:port/name, or a folder that stands in for a topic"
]
Output = Annotated[
    str | None,
    "a new Parquet folder or catalog:TABLE for all rows, instead of showing the first",
]
TargetSize = Annotated[int, "the size of the new files in megabytes"]
Interval = Annotated[str, "the time between two batches"]
Drain = Annotated[bool, "take what is there, then stop"]

_MEGABYTE = 1024**2


class StaleSource(RuntimeError):
    """Raised when a source's latest record is older than its freshness threshold."""


class UsageError(ValueError):
    """Raised when a command's options are invalid or incompatible."""


# Ingestion.


def generate(
    spark: SparkSession,
    folder: Annotated[str, "a new folder for the files"],
    count: Annotated[int, "the number of claims"] = PopulationConfig.claims,
    providers: Annotated[int, "the number of providers"] = PopulationConfig.providers,
    seed: Annotated[int, "the same seed gives the same claims"] = PopulationConfig.seed,
    catalog: Annotated[
        str | None, "a new folder for the matching price catalog, as Parquet"
    ] = None,
) -> None:
    """Write synthetic claims with injected fraud as JSON-lines files, and show the fraudulent providers."""
    claims_df = generate_claims(
        spark, PopulationConfig(claims=count, providers=providers, seed=seed)
    )
    claims_df.select(schemas.CLAIM.names).write.json(folder)
    if catalog:
        procedure_catalog(spark).write.parquet(catalog)
    _show(
        claims_df.filter("is_inflated")
        .groupBy("provider_id")
        .agg(F.count("*").alias("inflated_claims"))
    )


def ingest(
    lake: Lake,
    source: ClaimFiles,
    table: Annotated[
        str | None, "the path of a bronze table to append to instead of the lake's own"
    ] = None,
    enforce_schema: Annotated[
        bool, "refuse files with unknown fields or wrong types, and show them"
    ] = False,
) -> None:
    """Append raw claim files to the bronze table."""
    target = BronzeTable(lake.spark, table) if table else lake.bronze
    if enforce_schema:
        _show(ingest_conforming_files(source, target).filter("not accepted"))
    else:
        ingest_files(source, target)


def publish(spark: SparkSession, source: ClaimFiles, topic: TopicAddress) -> None:
    """Publish claim files to a topic, keyed by claim ID."""
    publish_files(spark, source, open_topic(topic))


def stream(
    lake: Lake,
    job: Annotated[
        Literal["bronze", "silver", "billing", "alerts", "repeats", "monitor"],
        "what to keep current",
    ],
    topic: TopicAddress,
    catalog: Annotated[
        str | None, "the Parquet price catalog, which the alerts job needs"
    ] = None,
    interval: Interval = DEFAULT_INTERVAL,
    drain: Drain = False,
) -> None:
    """Run a streaming job on the claim topic until stopped, resuming from its checkpoint in the lake."""
    messages_df = open_topic(topic).read_stream(lake.spark)
    stream_options = {
        "checkpoint": lake.checkpoint(job),
        "interval": UNTIL_DRAINED if drain else interval,
    }
    match job:
        case "bronze":
            streaming_query = claims.start_bronze_ingest(
                messages_df, lake.streamed, **stream_options
            )
        case "silver":
            incremental.initialize_missing_tables(lake, lake.bronze.read())
            streaming_query = claims.start_silver_upsert(
                messages_df, lake, **stream_options
            )
        case "billing":
            streaming_query = billing.start_daily_billing(
                messages_df, lake, **stream_options
            )
        case "alerts":
            if not catalog:
                raise UsageError("The alerts job needs --catalog")
            prices_df = lake.spark.read.schema(schemas.PROCEDURE).parquet(catalog)
            streaming_query = watches.start_price_alerts(
                messages_df, prices_df, lake.price_alerts, **stream_options
            )
        case "repeats":
            streaming_query = repeats.start_repeat_alerts(
                messages_df, lake.repeat_alerts, **stream_options
            )
        case "monitor":
            streaming_query = watches.start_monitor(
                messages_df, lake.stream_hours, **stream_options
            )
    if drain:
        streaming_query.awaitTermination()
    else:
        # A job may run two streaming queries and must terminate if either fails.
        lake.spark.streams.awaitAnyTermination()


# Table builds and data quality.


def daily(
    lake: Lake,
    strict: Annotated[
        bool, "fail on claims without a readable time instead of setting them aside"
    ] = False,
    keep_loaded: Annotated[
        bool, "add the export to the serving table instead of replacing its rows"
    ] = False,
) -> None:
    """Run or resume the daily pipeline from bronze to the dashboard. A failed check blocks downstream stages."""
    claims.append_streamed_to_bronze(lake)
    results = run_daily(lake, lake.bronze.read(), strict, keep_loaded)
    _show(build_stage_report(lake.spark, results))
    require_success(results)


def build(
    lake: Lake,
    source: Annotated[str | None, "claim files to append to bronze first"] = None,
) -> None:
    """Append streamed claims to bronze, then fully rebuild silver and both gold tables."""
    claims.append_streamed_to_bronze(lake)
    if source:
        lakehouse.ingest_and_build(lake, source)
    else:
        lakehouse.build_gold(lake, lake.bronze.read())


def backlog(lake: Lake, output: Output = None) -> None:
    """List providers that have changed since gold and the mart were built. Requires a catalog-backed lake."""
    if not lake.database:
        raise UsageError("Only a lake in the catalog keeps views")
    _save_or_show(catalog_reports.build_backlog_report(lake).filter("is_stale"), output)


def merge(
    lake: Lake,
    source: Annotated[str | None, "claim files to append to bronze and merge"],
    restart: Annotated[
        bool, "first rewrite both tables from bronze, to take in what was only ingested"
    ] = False,
) -> None:
    """Merge new claim files and new bronze corrections into the incremental silver and daily tables."""
    if restart:
        incremental.initialize_silver(lake, lake.bronze.read())
        incremental.initialize_daily(lake)
    else:
        incremental.initialize_missing_tables(lake, lake.bronze.read())
    if source:
        ingest_files(source, lake.bronze)
        incremental.merge_into_silver(
            lake, rows_from_lines(read_lines(lake.spark, source))
        )
    incremental.propagate_corrections(lake)
    incremental.refresh_daily(lake)


def check(
    lake: Lake, tier: Annotated[Literal["gold", "mart"], "the tables to check"]
) -> None:
    """Run data quality checks on the stored gold tables or mart, and fail if any check fails."""
    report_df = gates.check_gold(lake) if tier == "gold" else gates.check_mart(lake)
    _show(report_df)
    gates.require_passed(report_df)


def freshness(
    lake: Lake,
    source: Annotated[Literal["bronze", "serving"], "the table to grade"],
    at: Annotated[datetime | None, "an ISO time to grade it at instead of now"] = None,
) -> None:
    """Check the age of a source's latest record, and fail if the source is stale."""
    checked_at = at or datetime.now(UTC)
    if source == "bronze":
        thresholds = gates.BRONZE_FRESHNESS
        df = lake.bronze.read()
        event_time = parse_time(F.col("submitted_at"))
    else:
        thresholds = gates.SERVING_FRESHNESS
        df = lake.serving.read()
        event_time = F.col("claim_date")
    # Ignore timestamps after the check time, or a single future-dated row would keep the source fresh indefinitely.
    result = thresholds.grade(
        df, F.when(event_time <= F.lit(checked_at), event_time), [checked_at]
    ).first()
    print(
        json.dumps(
            {"source": source, "age_hours": result.age_hours, "status": result.status}
        )
    )
    if result.status == "error":
        raise StaleSource(f"{source} is stale")


def duplicates(lake: Lake, top: Annotated[int, "how many ids to show"] = 10) -> None:
    """Show the claim IDs with the most duplicates in bronze."""
    _show(find_top_duplicates(lake.bronze.read(), top), top)


def quarantine(lake: Lake) -> None:
    """Quarantine bronze rows rejected from silver, and show counts by rejection reason."""
    lakehouse.quarantine_rejected(lake, lake.bronze.read_traced())
    _show(lake.rejected_claims.read().groupBy("reason").count())


# Serving.


def export(lake: Lake) -> None:
    """Export daily billing as gzip CSV files and print the output directory."""
    serving.export_gold(lake)
    print(lake.export.path)


def load(
    lake: Lake,
    source: ExportFiles,
    mode: Annotated[
        serving.LoadMode, "what becomes of provider-days that were loaded before"
    ] = "append",
    force: Annotated[bool, "append files again that were already loaded"] = False,
) -> None:
    """Load CSV exports into the serving layer and rebuild the fraud mart."""
    match mode:
        case "append":
            serving.append_files(lake, source, force)
        case "upsert":
            serving.upsert_files(lake, source)
        case "replace-days":
            serving.replace_days(lake, source)
    serving.build_mart(lake, mode)


def watch_exports(
    lake: Lake,
    source: ExportFiles,
    interval: Interval = DEFAULT_INTERVAL,
    drain: Drain = False,
) -> None:
    """Watch for new CSV exports and load each exactly once, until stopped."""
    checkpoint = lake.checkpoint("autoload")
    autoload.start_autoload(
        source, lake, checkpoint, UNTIL_DRAINED if drain else interval
    ).awaitTermination()


def dashboard(lake: Lake) -> None:
    """Rebuild the dashboard's chart data from the mart."""
    serving.build_dashboard(lake)


# Bronze versioning and time travel.


def correct(
    lake: Lake, requests: Annotated[str, "a Parquet table of correction requests"]
) -> None:
    """Apply pending amount corrections to bronze, committing one version per day."""
    corrections.apply_corrections(
        lake.bronze, lake.spark.read.schema(schemas.CORRECTION).parquet(requests)
    )


def restore(
    lake: Lake, version: Annotated[int, "the version whose amounts were right"]
) -> None:
    """Roll back all corrections since a bronze version by committing a new version. They are not reapplied."""
    print(json.dumps(asdict(lake.bronze.restore(version))))


def history(lake: Lake) -> None:
    """Show the bronze table's recent version history."""
    _show(
        corrections.read_correction_history(lake.bronze).orderBy(F.desc("version_no"))
    )


def as_of(
    lake: Lake,
    version: Annotated[int | None, "a version number"] = None,
    time: Annotated[
        datetime | None, "an ISO time, UTC unless it gives an offset"
    ] = None,
    output: Output = None,
) -> None:
    """Read the bronze table as of a version or timestamp."""
    if (version is None) == (time is None):
        raise UsageError("Give either --version or --time")
    _save_or_show(
        lake.bronze.read(lake.bronze.version_at(time) if time else version), output
    )


def diff(
    lake: Lake,
    old_version: Annotated[int, "the earlier version"],
    new_version: Annotated[int, "the later version"],
    output: Output = None,
) -> None:
    """List bronze rows whose amount differs between two versions."""
    _save_or_show(lake.bronze.amount_changes(old_version, new_version), output)


def walkthrough(lake: Lake, source: ClaimFiles) -> None:
    """Demonstrate versioning on a separate table: load claim files, correct a claim, and print a JSON summary."""
    print(
        json.dumps(
            corrections.run_correction_walkthrough(source, lake.walkthrough), indent=2
        )
    )


# File layout.


def detail(lake: Lake, output: Output = None) -> None:
    """List the row count, file count and size in bytes of each bronze date partition."""
    _save_or_show(
        describe_partitions(lake.bronze.read_traced()).orderBy(
            F.desc("submitted_date")
        ),
        output,
    )


def compact(
    lake: Lake, target_mb: TargetSize = maintenance.TARGET_FILE_BYTES // _MEGABYTE
) -> None:
    """Compact small files in bronze, and drop superseded rows from the merged tables."""
    print(
        json.dumps(
            asdict(maintenance.compact(lake.bronze.table, target_mb * _MEGABYTE))
        )
    )
    if lake.merged_daily.exists():
        incremental.refresh_daily(lake)
    for table in (lake.merged_silver, lake.merged_daily, lake.streamed_daily):
        table.drop_outdated()


def cluster(
    lake: Lake, target_mb: TargetSize = maintenance.TARGET_FILE_BYTES // _MEGABYTE
) -> None:
    """Overwrite the claims_by_provider table with bronze rows clustered by provider."""
    maintenance.cluster_by_provider(
        lake.bronze.table, lake.clustered, target_mb * _MEGABYTE
    )


# Queries.


def sql(
    lake: Lake,
    statement: Annotated[str, "Spark SQL; SHOW VIEWS lists the names"],
    output: Output = None,
) -> None:
    """Run a SQL query on the lake's tables."""
    register_views(lake)
    _save_or_show(lake.spark.sql(statement), output)


def query(
    spark: SparkSession,
    name: Annotated[str, "the query; docs/queries.md lists them"],
    data_dir: Annotated[
        str, "the folder that holds the input tables, a lake, or catalog:DATABASE"
    ],
    output: Output = None,
) -> None:
    """Run a predefined query on a data directory."""
    available_queries = discover_queries()
    if name not in available_queries:
        raise UsageError(
            f"No query {name!r}. There are: {', '.join(available_queries)}"
        )
    _save_or_show(available_queries[name](spark, data_dir), output)


COMMANDS = (
    *(generate, ingest, publish, stream),
    *(daily, build, backlog, merge, check, freshness, duplicates, quarantine),
    *(export, load, watch_exports, dashboard),
    *(correct, restore, history, as_of, diff, walkthrough),
    *(detail, compact, cluster),
    *(sql, query),
)


def _save_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        save(df, output)
    else:
        _show(df)


def _show(df: DataFrame, count: int = 20) -> None:
    df.show(count, truncate=60)
