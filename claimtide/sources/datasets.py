"""Input tables, read from a data folder (each stored as ``<name>.parquet``) or from a catalog database."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimtide import schemas
from claimtide.sources.catalog_tables import catalog_name, conform_to_schema
from claimtide.sources.lake import Lake
from claimtide.sources.line_files import dump_lines, restore_files
from claimtide.sources.tables import row_location_columns
from claimtide.sources.topics import FolderTopic


class Dataset:
    """Reads the input tables with their declared schemas. Stored timestamps have no time zone and represent UTC.

    If the folder is a lake, its bronze table is used as ``claims_submitted``. Pass ``catalog:<database>``
    instead of a folder to read the tables of that database.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._database = catalog_name(self.folder)

    @property
    def claims(self) -> DataFrame:
        """The raw claim events ingested so far."""
        if self._lake:
            return self._lake.bronze.read().select(schemas.CLAIM.names)
        return self._read("claims_submitted", schemas.CLAIM)

    @property
    def traced_claims(self) -> DataFrame:
        """The raw claim events with their source file path, file size and row index."""
        return (
            self._lake.bronze.read_traced()
            if self._lake
            else self.claims.select("*", *row_location_columns())
        )

    @property
    def landing_lines(self) -> DataFrame:
        """JSON Lines files awaiting ingestion, one row per line."""
        return self._read("landing_lines", schemas.LANDING_LINE)

    @property
    def messages(self) -> DataFrame:
        """The claim topic's messages as stored by the broker."""
        return self._read("claim_messages", schemas.MESSAGE)

    @property
    def message_stream(self) -> DataFrame:
        """The claim topic's messages as a streaming DataFrame, read in place."""
        if self._database:
            return conform_to_schema(
                self.spark.readStream.table(f"{self._database}.claim_messages"),
                schemas.MESSAGE,
            )
        # A file stream needs a folder or a glob. The path may be a single file, so the braces turn it into a glob.
        return FolderTopic(f"{self.folder}/{{claim_messages.parquet}}").read_stream(
            self.spark
        )

    @property
    def export_lines(self) -> DataFrame:
        """CSV files exported for the serving load, one row per line."""
        return self._read("export_lines", schemas.EXPORT_LINE)

    @property
    def corrections(self) -> DataFrame:
        """Requests to correct a claim's amount."""
        return self._read("claim_corrections", schemas.CORRECTION)

    @property
    def audits(self) -> DataFrame:
        """Audit results for individual claims."""
        return self._read("claim_audits", schemas.AUDIT)

    @property
    def catalog(self) -> DataFrame:
        """The legitimate price range of each procedure."""
        return self._read("procedure_catalog", schemas.PROCEDURE)

    def landing_dump(self, output_dir: str) -> str:
        """Write the archived claim lines to a new folder, ignoring original file boundaries, and return its path."""
        return dump_lines(self.landing_lines, output_dir)

    def landing_files(self, output_dir: str) -> str:
        """Restore the archived claim files to a new folder and return its path."""
        return restore_files(self.landing_lines, output_dir, "landed_at")

    def export_files(self, output_dir: str) -> str:
        """Restore the archived CSV files to a new folder and return its path."""
        return restore_files(self.export_lines, output_dir, "exported_at")

    @cached_property
    def _lake(self) -> Lake | None:
        if self._database:
            return None
        lake = Lake(self.spark, self.folder)
        return lake if lake.bronze.table.exists() else None

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        if self._database:
            return conform_to_schema(
                self.spark.table(f"{self._database}.{table_name}"), schema
            )
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
