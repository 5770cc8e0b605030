"""Deduplicate and apply amount corrections, and compute their effect on claims and spike flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from claimtide import schemas
from claimtide.operators import gold, increments
from claimtide.operators.changes import join_snapshots
from claimtide.operators.joins import skew_aware_join, bloom_filtered_join
from claimtide.operators.silver import BILLING_COLUMNS, clean_claims
from claimtide.runtime.scratch import materialize

# A corrected row's amount history, oldest first. ``version`` is when an entry takes effect and ``set_in`` is the
# update that set its amount. The first entry is the original amount. Uncorrected rows have no history.
AMOUNT_HISTORY_TYPE = ArrayType(
    schemas.columns(version=schemas.COUNT, set_in=schemas.COUNT, amount=schemas.REAL)
)


def amount_entry_as_of(version: int) -> Column:
    """Return the ``amounts`` entry in effect at ``version``, or null if the row was never corrected."""
    return F.try_element_at(
        F.filter("amounts", lambda entry: entry["version"] <= version), F.lit(-1)
    )


def with_amount_history(df: DataFrame, history: Column) -> DataFrame:
    """Set ``amounts`` to ``history`` and update ``billed_amount`` from its latest entry, if any."""
    latest_entry = F.try_element_at("amounts", F.lit(-1))
    current_amount = F.when(latest_entry.isNull(), F.col("billed_amount")).otherwise(
        latest_entry["amount"]
    )
    return df.withColumn("amounts", history).withColumn("billed_amount", current_amount)


def apply_amount_corrections(
    bronze_df: DataFrame, corrections_df: DataFrame
) -> DataFrame:
    """Append the latest correction per claim and ``version`` to the ``amounts`` history of matching bronze rows."""
    version = F.col("version")
    entries_df = corrections_df.groupBy("claim_id", version).agg(
        _build_amount_entry(version, version, _latest_requested_amount()).alias("entry")
    )
    per_claim_df = entries_df.groupBy("claim_id").agg(
        F.sort_array(F.collect_list("entry")).alias("requested")
    )
    correction_count = corrections_df.count()
    row_index = F.col("row_index")
    joined_df = bloom_filtered_join(
        bronze_df,
        per_claim_df,
        "claim_id",
        keep_unmatched=True,
        at_most=correction_count,
        position=row_index,
    )
    initial_history = F.array(
        _build_amount_entry(F.lit(0), F.lit(None), F.col("billed_amount"))
    )
    history = F.coalesce(
        F.concat(F.coalesce("amounts", initial_history), "requested"), "amounts"
    )
    return with_amount_history(joined_df, history).select(bronze_df.columns)


def restore_amounts(
    bronze_df: DataFrame, target_version: int, new_version: int
) -> DataFrame:
    """Restore bronze amounts to ``target_version``, recording the restore as ``new_version``."""
    entry = amount_entry_as_of(target_version)
    restored_history = F.array_append(
        "amounts",
        _build_amount_entry(F.lit(new_version), entry["set_in"], entry["amount"]),
    )
    has_later_version = F.array_max("amounts.version") > target_version
    return with_amount_history(
        bronze_df,
        F.when(has_later_version, restored_history).otherwise(F.col("amounts")),
    )


def count_changes_by_version(df: DataFrame, after_version: int) -> DataFrame:
    """Count ``rows_matched`` and ``rows_changed`` for each version after ``after_version`` that matched a row."""
    is_changed = ~F.col("entry.amount").eqNullSafe(
        F.get("amounts", F.col("place") - 1)["amount"]
    )
    return (
        df.select("amounts", F.posexplode("amounts").alias("place", "entry"))
        .filter(F.col("entry.version") > after_version)
        .groupBy("entry.version")
        .agg(
            F.count("*").alias("rows_matched"),
            F.count_if(is_changed).alias("rows_changed"),
        )
    )


def compute_claim_changes(bronze_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return the billing columns of each corrected claim ``before`` and ``after`` all of its corrections.

    A correction can void or reinstate a claim. It also sets the same amount on all of the claim's rows, so the
    deduplication tie-break may select a different row and reassign the claim to another provider.
    """
    columns = ["claim_id", *BILLING_COLUMNS]
    amounts_df = corrections_df.groupBy("claim_id").agg(
        _latest_requested_amount().alias("new_amount")
    )
    matched_df = skew_aware_join(
        bronze_df,
        amounts_df,
        "claim_id",
        at_most=corrections_df.count(),
        position=F.col("row_index"),
    )
    before_df = materialize(matched_df.select(*columns, "new_amount").distinct())
    after_df = before_df.withColumn("billed_amount", F.col("new_amount"))
    return join_snapshots(
        clean_claims(before_df, columns), clean_claims(after_df, columns), ["claim_id"]
    )


def compute_flag_changes(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the provider-days whose spike flag is ``raised`` or ``cleared`` by :func:`compute_claim_changes` output.

    ``totals_df`` holds the daily totals before the changes. Only the changed claims are cleaned again.
    """
    daily_changes_df = increments.apply_daily_deltas(
        increments.build_daily_state(totals_df),
        increments.compute_daily_deltas(changes_df),
    )
    was_flagged, is_flagged = (
        F.coalesce(f"{side}.is_billing_spike", F.lit(False))
        for side in ("before", "after")
    )
    return gold.cast_claim_date(
        daily_changes_df.filter(was_flagged != is_flagged)
    ).select(
        *gold.DAY_KEY,
        F.when(is_flagged, "raised").otherwise("cleared").alias("change_type"),
        F.col("before.avg_billed_amount").alias("old_avg_billed"),
        F.col("after.avg_billed_amount").alias("new_avg_billed"),
        F.col("before.rolling_7day_avg_billed").alias("old_baseline"),
        F.col("after.rolling_7day_avg_billed").alias("new_baseline"),
    )


def _build_amount_entry(version: Column, set_in: Column, amount: Column) -> Column:
    return F.struct(version, set_in, amount).cast(AMOUNT_HISTORY_TYPE.elementType)


def _latest_requested_amount() -> Column:
    return F.max_by("billed_amount", F.struct("corrected_at", "correction_id"))
