"""CSV export of daily billing for the serving layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions.billing_csv import CSV_OPTIONS
from claimtide.runtime.literals import create_empty_df
from claimtide.sources.tables import Table

_CSV_OPTIONS = CSV_OPTIONS | {
    "header": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
}


class CsvExport(Table):
    """Daily billing as gzip CSV files, each with a header, written in parallel by the executors.

    The folder contains only the latest export. The previous export stays in place until the new one is complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.DAILY_BILLING)

    def read(self) -> DataFrame:
        """Read the exported rows. CSV can't distinguish empty IDs from null IDs, so both are read as null."""
        return self.read_for_serving().select(self.schema.names)

    def read_for_serving(self) -> DataFrame:
        """Read the exported rows with their file name and modification time. Fails on malformed records."""
        if not self.exists():
            return create_empty_df(self.spark, schemas.SERVING)
        self.create()
        reader = self.spark.read.schema(self.schema).options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        return (
            reader.option("lineSep", "\n")
            .csv(self.path)
            .select(
                *self.schema.names,
                F.col("_metadata.file_name").alias("file_name"),
                F.lit(None).cast(schemas.COUNT).alias("line_no"),
                F.col("_metadata.file_modification_time").alias("exported_at"),
            )
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.options(**_CSV_OPTIONS).csv(path, compression="gzip", lineSep="\n")
