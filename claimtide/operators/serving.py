"""Serving layer transforms: CSV parsing, the fraud mart, and the datasets for the two dashboard charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions import billing_csv
from claimtide.functions.costly import with_expensive_columns
from claimtide.functions.money import spike_ratio
from claimtide.functions.times import utc_date
from claimtide.operators.gold import DAY_KEY, cast_claim_date
from claimtide.operators.ordering import SLICE_ROWS, with_running_totals

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"

# Sort key for the versions of a provider-day; the highest value is the latest version.
RECENCY_COLUMNS = ("exported_at", "file_name", "line_no")

SERIES_LABEL_LENGTH = 8


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV ``line_text`` into typed columns and add its ``outcome`` and rejection ``reason``.

    Empty lines and headers are skipped. A line is loaded if it has exactly seven fields and every non-empty
    field casts to its column type. ``line_text`` is retained only for rejected lines.
    """
    line, fields = F.col("line_text"), F.col("fields")
    typed_df = with_expensive_columns(
        with_expensive_columns(lines, fields=billing_csv.split_fields(line)),
        **billing_csv.cast_fields(fields),
    )
    is_skipped = (line == "") | billing_csv.is_header(fields)
    reason = F.when(is_skipped, None).when(
        ~billing_csv.has_all_fields(fields), "field_count"
    )
    for name in schemas.DAILY_BILLING.names:
        reason = reason.when(
            fields[name].isNotNull() & F.col(name).isNull(), f"bad_{name}"
        )
    is_rejected = F.col("reason").isNotNull()
    outcome = F.when(is_skipped, SKIPPED).when(is_rejected, REJECTED).otherwise(LOADED)
    validated_df = typed_df.withColumn("reason", reason)
    return validated_df.withColumns(
        {"outcome": outcome, "line_text": F.when(is_rejected, line)}
    ).drop("fields")


def select_loaded_rows(classified_df: DataFrame) -> DataFrame:
    """Return the loaded lines with the serving schema."""
    return classified_df.filter(F.col("outcome") == LOADED).select(
        schemas.SERVING.names
    )


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    return classified_df.filter(F.col("outcome") == REJECTED).select(
        schemas.REJECTED_LINE.names
    )


def load_log(classified_df: DataFrame) -> DataFrame:
    """Summarize each file delivery: line counts by outcome, plus the date range and total billed of loaded rows."""
    outcome = F.col("outcome")
    loaded_date = F.when(outcome == LOADED, utc_date("claim_date"))
    return classified_df.groupBy("file_name", "exported_at").agg(
        *[
            F.count_if(outcome == status).alias(f"{status}_lines")
            for status in (LOADED, REJECTED, SKIPPED)
        ],
        F.min(loaded_date).alias("first_date"),
        F.max(loaded_date).alias("last_date"),
        F.sum(F.when(outcome == LOADED, F.col("total_billed"))).alias("total_billed"),
    )


def aggregate_load_log_by_file(load_log_df: DataFrame) -> DataFrame:
    """Aggregate the load log across all deliveries of each file name."""
    return load_log_df.groupBy("file_name").agg(
        *[
            F.sum(f"{status}_lines").alias(f"{status}_lines")
            for status in (LOADED, REJECTED, SKIPPED)
        ],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("total_billed").cast(schemas.GRAND_TOTAL).alias("total_billed"),
    )


def extract_raw_spike_flags(lines: DataFrame) -> DataFrame:
    """Return the raw ``is_billing_spike`` string of each seven-field record, even if other fields are invalid."""
    fields = F.col("fields")
    is_record = billing_csv.has_all_fields(fields) & ~billing_csv.is_header(fields)
    split_df = with_expensive_columns(
        lines, fields=billing_csv.split_fields(F.col("line_text"))
    )
    return split_df.filter(is_record).select("fields.is_billing_spike")


def stage_serving_rows(serving_df: DataFrame) -> DataFrame:
    """Drop serving rows with a null provider or date, and cast ``claim_date`` to a date."""
    return cast_claim_date(
        serving_df.filter(
            F.col("provider_id").isNotNull() & F.col("claim_date").isNotNull()
        )
    )


def find_duplicate_provider_days(staged_df: DataFrame) -> DataFrame:
    """Return duplicated provider-days with their counts of occurrences, source files and distinct versions."""
    counts_df = staged_df.groupBy(*DAY_KEY).agg(
        F.count("*").alias("occurrence_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.count_distinct(F.struct(*schemas.DAILY_METRICS.names)).alias(
            "distinct_versions"
        ),
    )
    return counts_df.filter(F.col("occurrence_count") > 1)


def get_latest_lines(staged_df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the latest row per key by export time, file and line. The whole row is kept, including nulls."""
    value_columns = [
        name
        for name in (*RECENCY_COLUMNS, *schemas.DAILY_METRICS.names)
        if name not in key_columns
    ]
    return (
        staged_df.groupBy(*key_columns)
        .agg(F.max(F.struct(*value_columns)).alias("newest"))
        .select(*key_columns, "newest.*")
    )


def build_fraud_mart(staged_df: DataFrame) -> DataFrame:
    """Add ``spike_ratio`` (daily average / baseline) to the staged rows. The spike flag isn't recomputed."""
    ratio = spike_ratio(F.col("avg_billed_amount"), F.col("rolling_7day_avg_billed"))
    return staged_df.select(*schemas.STAGED.names, ratio.alias("spike_ratio"))


def build_provider_series(
    mart_df: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Build a labelled time series of daily averages per provider, with points numbered in date order.

    Forced loads can duplicate a provider-day any number of times, so series length isn't bounded by the date range.
    """
    average = F.col("avg_billed_amount")
    points_df = mart_df.select(
        "provider_id", "claim_date", average, average.isNull().alias("no_average")
    )
    order_columns = ["claim_date", "no_average", "avg_billed_amount"]
    numbered_df = with_running_totals(
        points_df, ["provider_id"], order_columns, {"point_no": F.lit(1)}, slice_rows
    )
    labelled_df = numbered_df.withColumn(
        "series_label", F.substring("provider_id", 1, SERIES_LABEL_LENGTH)
    )
    return labelled_df.select(schemas.SERIES_POINT.names)


def select_flagged_spikes(mart_df: DataFrame) -> DataFrame:
    """Return the flagged provider-days and their spike ratios, sorted by date."""
    flagged_df = mart_df.filter("is_billing_spike").select(schemas.SPIKE_POINT.names)
    # The partition id salts the sort key so that a heavily duplicated row can be spread over several tasks.
    return flagged_df.orderBy(
        "claim_date", "provider_id", "spike_ratio", F.spark_partition_id()
    )
