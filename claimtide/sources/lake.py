"""Table definitions and locations for a deployment: folders under one root, or named tables in the session catalog."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from claimtide import schemas
from claimtide.operators.gold import DAY_KEY
from claimtide.operators.increments import DAILY_STATE, SILVER_STATE, STATE_PRECEDENCE
from claimtide.runtime.scratch import new_workspace_path
from claimtide.sources.bronze_table import BronzeTable
from claimtide.sources.catalog_tables import (
    catalog_name,
    ensure_database_location,
    get_table_location,
)
from claimtide.sources.csv_export import CsvExport
from claimtide.sources.merged_table import MergedTable
from claimtide.sources.tables import Table

BRONZE = "claims_submitted"


class _TableDescriptor:
    """Declares a plain lake table, instantiated on access and cached per lake."""

    def __init__(self, name: str, schema: StructType, partition_by: str | None = None):
        self.name, self._partition_by = name, partition_by
        self._schema = (
            schemas.columns(schema, load_id=schemas.TEXT)
            if partition_by == "load_id"
            else schema
        )

    def __set_name__(self, owner: type, attribute: str) -> None:
        self._attribute = attribute

    def __get__(self, lake: "Lake", owner: type) -> Table:
        path = lake.location(self.name)
        name = lake.catalog_name(self.name)
        return vars(lake).setdefault(
            self._attribute,
            Table(lake.spark, path, self._schema, self._partition_by, name),
        )


class Lake:
    """The tables at an address, either a folder or ``catalog:<database>``. A table is empty until a job writes to it.

    For a catalog-backed lake, ``names`` overrides the default name of any table or view and may point to any database.
    Missing databases are created. Exports, checkpoints and merged tables are stored under the location of the
    database in ``address``.
    """

    # A copy of bronze clustered by provider.
    clustered = _TableDescriptor("claims_by_provider", schemas.BRONZE)

    providers = _TableDescriptor("dim_providers", schemas.PROVIDER)
    daily = _TableDescriptor("provider_daily_billing", schemas.DAILY_BILLING)
    alert_history = _TableDescriptor("spike_alert_history", schemas.ALERT_HISTORY)

    # Serving tables for append, upsert and daily partition overwrite loads, and a log with one row per export file load.
    serving = _TableDescriptor("served_daily_billing", schemas.SERVING, "load_id")
    serving_upserted = _TableDescriptor(
        "upserted_daily_billing", schemas.SERVING_BY_DAY, "claim_date"
    )
    serving_by_day = _TableDescriptor(
        "replaced_daily_billing", schemas.SERVING_BY_DAY, "claim_date"
    )
    load_log = _TableDescriptor("load_log", schemas.LOAD_LOG, "load_id")

    mart = _TableDescriptor("fraud_signal_mart", schemas.MART)
    series = _TableDescriptor("dashboard_provider_series", schemas.SERIES_POINT)
    spikes = _TableDescriptor("dashboard_flagged_spikes", schemas.SPIKE_POINT)

    # Quarantine tables: rows rejected from silver, claims without a timestamp, and malformed export lines.
    rejected_claims = _TableDescriptor("rejected_claims", schemas.REJECTED_CLAIM)
    undated_claims = _TableDescriptor("undated_claims", schemas.SILVER)
    rejected_lines = _TableDescriptor(
        "rejected_lines", schemas.REJECTED_LINE, "load_id"
    )

    price_alerts = _TableDescriptor("price_alerts", schemas.PRICE_ALERT)
    repeat_alerts = _TableDescriptor("repeat_billing_alerts", schemas.REPEAT_ALERT)
    stream_hours = _TableDescriptor("stream_hours", schemas.STREAM_HOUR)

    def __init__(
        self, spark: SparkSession, address: str, names: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.database = catalog_name(address)
        self._names = dict(names or {})
        if self._names and not self.database:
            raise ValueError("Only the tables of a lake in the catalog have names.")
        self.root = (
            ensure_database_location(spark, self.database)
            if self.database
            else address.rstrip("/")
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake in the session's shared workspace. It lasts until the application ends."""
        return cls(spark, new_workspace_path(spark))

    @classmethod
    @contextmanager
    def fresh_in_catalog(cls, spark: SparkSession) -> Iterator["Lake"]:
        """Yield an empty lake in a temporary database that is dropped on exit."""
        database = f"claimtide_{uuid.uuid4().hex}"
        spark.sql(f"create database {database} location ?", [new_workspace_path(spark)])
        try:
            yield cls(spark, f"catalog:{database}")
        finally:
            spark.sql(f"drop database {database} cascade")

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the lake root."""
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return self.path(f"checkpoints/{stream_name}")

    def catalog_name(self, default_name: str) -> str | None:
        """Return the qualified name of a table or view, or ``None`` if the lake isn't catalog-backed."""
        name = self._names.get(default_name, default_name)
        return self.database and (name if "." in name else f"{self.database}.{name}")

    def location(self, default_name: str) -> str:
        """Return the storage location of the table with the given default name."""
        return (
            get_table_location(self.spark, self.catalog_name(default_name))
            if self.database
            else self.path(default_name)
        )

    def tables(self) -> dict[str, Table]:
        """Return the plain tables, keyed by default name."""
        return {
            member.name: getattr(self, attr)
            for attr, member in vars(Lake).items()
            if isinstance(member, _TableDescriptor)
        }

    @cached_property
    def bronze(self) -> BronzeTable:
        """Raw claims ingested from files and from the topic."""
        return BronzeTable(self.spark, self.location(BRONZE), self.catalog_name(BRONZE))

    @cached_property
    def streamed(self) -> Table:
        """Claims written by the streaming file sink, staged for loading into bronze."""
        return Table(
            self.spark, self.path("streamed_claims"), schemas.BRONZE, "submitted_date"
        )

    @cached_property
    def walkthrough(self) -> BronzeTable:
        """A scratch table for the correction walkthrough to overwrite, so it never modifies the real bronze table."""
        return BronzeTable(self.spark, self.path("walkthrough"), partitioned=False)

    @cached_property
    def export(self) -> CsvExport:
        """Daily billing as CSV files."""
        return CsvExport(self.spark, self.path("export"))

    @cached_property
    def merged_silver(self) -> MergedTable:
        """The silver table maintained by incremental merges and the stream."""
        return self._merged(
            "merged_silver_claims", SILVER_STATE, ["claim_id"], STATE_PRECEDENCE
        )

    @cached_property
    def merged_daily(self) -> MergedTable:
        """Daily billing updated incrementally from the merged silver table."""
        return self._merged("merged_daily_billing", DAILY_STATE, DAY_KEY)

    @cached_property
    def streamed_daily(self) -> MergedTable:
        """Daily billing maintained by the stream, using only its own messages."""
        return self._merged("streamed_daily_billing", DAILY_STATE, DAY_KEY)

    def _merged(
        self,
        default_name: str,
        schema: StructType,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> MergedTable:
        if view := self.catalog_name(default_name):
            ensure_database_location(self.spark, view.rpartition(".")[0])
        return MergedTable(
            self.spark, self.path(default_name), schema, key, newest_by, view
        )
