"""Compute daily billing directly from the claim stream, using two stateful streaming queries.

The first collects the versions of each claim and emits a changelog that retracts superseded ones. The second maintains
daily totals per provider and recomputes the affected days. A micro-batch only accesses the state of the claims and
providers it contains.
"""

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType, StructType

from claimtide import schemas
from claimtide.functions.times import utc_midnight
from claimtide.operators import increments, silver
from claimtide.operators.bronze import rows_from_messages
from claimtide.runtime.scratch import materialized
from claimtide.sources.lake import Lake
from claimtide.sources.tables import Table
from claimtide.streaming.batches import (
    DEFAULT_INTERVAL,
    UNTIL_DRAINED,
    for_each_batch,
    state_on_disk,
)

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRECEDENCE_COLUMNS = list(silver.PRECEDENCE[: len(silver.BILLING_COLUMNS)])
_CHANGELOG_SCHEMA = schemas.columns(
    StructType([schemas.CLAIM[name] for name in ("claim_id", *_PRECEDENCE_COLUMNS)]),
    sign=schemas.COUNT,
)

# Daily totals use integers to avoid precision loss in pandas. Days are epoch seconds; undated claims use a sentinel.
_DAILY_TOTAL_COLUMNS = ["day", "claims_count", "priced_claims", "cents"]
_NULL_DAY_SENTINEL = -(2**62)
_DELTA_SCHEMA = schemas.columns(
    provider_id=schemas.TEXT, **dict.fromkeys(_DAILY_TOTAL_COLUMNS, schemas.COUNT)
)
_PROVIDER_STATE_SCHEMA = schemas.columns(days=ArrayType(ArrayType(schemas.COUNT)))


def start_daily_billing(
    messages: DataFrame,
    lake: Lake,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start the changelog and provider totals queries that maintain ``lake.streamed_daily``, and return the latter."""
    changelog_table = Table(lake.spark, f"{checkpoint}/entries", _CHANGELOG_SCHEMA)
    changelog_table.create()
    changelog_df = _build_claim_changelog(rows_from_messages(messages))
    with state_on_disk(messages.sparkSession):
        changelog_query = for_each_batch(
            changelog_df,
            lambda batch_df, _: changelog_table.append(batch_df),
            f"{checkpoint}/claims",
            interval,
            "update",
        )
    if interval is UNTIL_DRAINED:
        changelog_query.awaitTermination()

    def upsert_daily_billing(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as materialized_df:
            previous_totals_df, deltas_df = (
                _to_daily_totals(materialized_df.where(F.col("is_move") == is_delta))
                for is_delta in (False, True)
            )
            updated_df = increments.apply_daily_deltas(
                increments.build_daily_state(previous_totals_df), deltas_df
            )
            lake.streamed_daily.merge(
                increments.select_daily_updates(updated_df), batch_id
            )

    provider_updates_df = (
        _compute_deltas(
            lake.spark.readStream.schema(_CHANGELOG_SCHEMA)
            .parquet(changelog_table.path)
            .dropDuplicates()
        )
        .mapInPandas(_preaggregate_deltas, _DELTA_SCHEMA)
        .groupBy("provider_id")
        .applyInPandasWithState(
            _apply_deltas,
            schemas.columns(_DELTA_SCHEMA, is_move=schemas.FLAG),
            _PROVIDER_STATE_SCHEMA,
            "append",
            "NoTimeout",
        )
    )
    with state_on_disk(lake.spark):
        return for_each_batch(
            provider_updates_df,
            upsert_daily_billing,
            f"{checkpoint}/providers",
            interval,
        )


def _build_claim_changelog(raw_df: DataFrame) -> DataFrame:
    """For each claim in a batch, emit all valid versions so far with ``sign`` 1, and retract superseded ones with -1.

    A superseded version never becomes current again, so the deduplicated changelog nets out to the current versions no
    matter how often an entry is emitted.
    """

    def with_sign(versions: Column, sign: int) -> Column:
        return F.transform(
            versions,
            lambda version: version.withField("sign", F.lit(sign).cast(schemas.COUNT)),
        )

    versions_df = raw_df.where(F.col("claim_id").isNotNull()).select(
        "claim_id", *_PRECEDENCE_COLUMNS
    )
    ranked_versions = F.col("best_first")
    superseded_versions = F.slice(ranked_versions, 2, F.size(ranked_versions))
    return (
        versions_df.mapInPandas(_deduplicate_batches, versions_df.schema)
        .groupBy("claim_id")
        .agg(
            F.sort_array(
                F.collect_set(F.struct(*_PRECEDENCE_COLUMNS)), asc=False
            ).alias("best_first")
        )
        .select(
            "claim_id",
            F.inline(
                F.concat(
                    with_sign(ranked_versions, 1), with_sign(superseded_versions, -1)
                )
            ),
        )
        .where(silver.rejection_reason().isNull())
    )


def _compute_deltas(changelog_df: DataFrame) -> DataFrame:
    """Convert each changelog entry into a signed delta to its provider's daily totals."""
    sign = F.col("sign")
    amount = F.col("billed_amount")
    claims_df = changelog_df.select(
        *silver.cast_silver_columns(silver.BILLING_COLUMNS), sign
    )
    return claims_df.select(
        "provider_id",
        F.coalesce(
            F.unix_seconds(utc_midnight("submitted_at")), F.lit(_NULL_DAY_SENTINEL)
        ).alias("day"),
        sign.alias("claims_count"),
        F.when(amount.isNull(), 0).otherwise(sign).alias("priced_claims"),
        F.coalesce((amount * 100).cast(schemas.COUNT) * sign, F.lit(0)).alias("cents"),
    )


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the highest-precedence row per claim in each pandas batch, to reduce skew before the shuffle."""
    for pdf in batches:
        yield pdf.sort_values(_PRECEDENCE_COLUMNS, na_position="first").drop_duplicates(
            "claim_id", keep="last"
        )


def _preaggregate_deltas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum deltas by provider and day in each pandas batch, to reduce skew before the shuffle."""
    for deltas_pdf in batches:
        yield deltas_pdf.groupby(["provider_id", "day"], as_index=False).sum()


def _apply_deltas(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield a provider's previous daily totals and new deltas, then update its state (one row per day with claims)."""
    totals_by_day = {
        day: totals for day, *totals in (state.get[0] if state.exists else [])
    }
    if totals_by_day:
        previous_rows = [
            (*key, day, *totals, False) for day, totals in totals_by_day.items()
        ]
        yield pd.DataFrame(previous_rows, columns=[*_DELTA_SCHEMA.names, "is_move"])
    for deltas_pdf in batches:
        for _, day, *deltas in deltas_pdf.to_numpy().tolist():
            totals_by_day[day] = [
                total + delta
                for total, delta in zip(totals_by_day.get(day, (0, 0, 0)), deltas)
            ]
        deltas_pdf["is_move"] = True
        yield deltas_pdf
    state.update(
        ([[day, *totals] for day, totals in totals_by_day.items() if totals[0]],)
    )


def _to_daily_totals(df: DataFrame) -> DataFrame:
    day, cents = F.col("day"), F.col("cents")
    total_billed = F.when(
        (F.col("priced_claims") != 0) | (cents != 0), cents.cast("decimal(20,0)") / 100
    )
    return df.select(
        "provider_id",
        F.when(day != _NULL_DAY_SENTINEL, F.timestamp_seconds(day)).alias("claim_date"),
        "claims_count",
        "priced_claims",
        total_billed.cast(schemas.TOTAL).alias("total_billed"),
    )
