"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# These don't affect results. Master, resource sizing and ``spark.checkpoint.dir`` are left to the deployment.
SETTINGS = {
    # Display timestamps in UTC, matching the tables.
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a few years of date partitions on the driver is faster than launching a job with one task each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Query plans can expose claim and provider ids, so the Spark UI is disabled. Use the event log to monitor jobs.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Get or create the Spark session for a CLI command."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()
