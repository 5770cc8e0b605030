"""Helpers for session catalog tables in any storage format, addressed with the ``catalog:`` prefix."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SCHEME = "catalog:"


def catalog_name(address: str) -> str | None:
    """Return the database or table name in a catalog address, or ``None`` if the address is a path."""
    return address.removeprefix(_SCHEME) if address.startswith(_SCHEME) else None


def ensure_database_location(spark: SparkSession, database: str) -> str:
    """Create the database if it doesn't exist and return its location."""
    spark.sql("create database if not exists identifier(?)", [database])
    return unquote(spark.catalog.getDatabase(database).locationUri)


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the location of the Parquet table ``database.table``, or its default location if not yet created."""
    if not spark.catalog.tableExists(name):
        database, _, table = name.rpartition(".")
        return f"{ensure_database_location(spark, database)}/{table}"
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql("describe extended identifier(?)", [name]).collect()
    }
    if metadata.get("Provider", "").lower() != "parquet":
        raise ValueError(f"Jobs keep Parquet tables, and {name} isn't one.")
    return metadata["Location"]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, treating ``timestamp_ntz`` values as UTC."""
    utc_columns = {
        name: F.concat(F.col(name).cast("string"), F.lit("Z")).cast("timestamp")
        for name, data_type in df.dtypes
        if data_type == "timestamp_ntz"
    }
    return df.withColumns(utc_columns).to(schema)


def save(df: DataFrame, address: str) -> None:
    """Write ``df`` to a new catalog table or as Parquet in a new folder. Fails if the target already exists."""
    if table := catalog_name(address):
        df.write.saveAsTable(table)
    else:
        df.write.parquet(address)
