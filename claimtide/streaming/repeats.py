"""Streaming alerts for repeat claims: the same service billed under a different claim ID within 24 hours.

Events are grouped by service and week in the state store. The last day of each week is also included in the next week.
A claim is a repeat if and only if, in event-time order, one of its events directly follows an event with a different
claim ID within 24 hours.

Within a UTC day, every claim except the earliest is a repeat, so high-volume days are mostly resolved map-side, before
the shuffle. Only boundary events are forwarded for comparison: the first and last events of the day's two earliest
claims, and the last events of its two latest claims.
"""

import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimtide import schemas
from claimtide.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from claimtide.operators import silver
from claimtide.operators.bronze import rows_from_messages
from claimtide.runtime.scratch import materialized
from claimtide.sources.tables import Table
from claimtide.streaming.batches import DEFAULT_INTERVAL, for_each_batch, state_on_disk

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
_MICROS_PER_WEEK = 7 * _MICROS_PER_DAY
_SERVICE_KEY = schemas.SERVICE.names
_ALERT_KEY = ["claim_id", *_SERVICE_KEY]
_DAY_KEY = [*_SERVICE_KEY, "midnight"]

# Maximum number of events per service and day that a pandas batch forwards for comparison.
_BUSY_DAY_THRESHOLD = 6

# ``lane`` salts the grouping key. Unresolved events use lane 0, where they are compared with the rest of their week.
# Repeats whose ``earlier`` claim is already known are distributed across the other lanes.
_ROUTED_SCHEMA = schemas.columns(
    schemas.SERVICE,
    midnight=schemas.COUNT,
    time=schemas.COUNT,
    claim_id=schemas.TEXT,
    lane=schemas.COUNT,
    earlier=schemas.TEXT,
)

# (microseconds since UTC midnight, claim ID)
ClaimEvent = tuple[int, str]


def start_repeat_alerts(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append one alert per repeat claim and service once both messages arrive. Each message is a separate event."""
    valid_df = rows_from_messages(messages).where(
        F.col("claim_id").isNotNull() & silver.rejection_reason().isNull()
    )
    claims_df = valid_df.select(silver.cast_silver_columns()).withColumn(
        "micros", F.unix_micros("submitted_at")
    )
    for name in _SERVICE_KEY:
        claims_df = claims_df.where(F.col(name) != "")
    time_of_day = F.pmod("micros", F.lit(_MICROS_PER_DAY))
    midnight = (F.col("micros") - time_of_day).alias("midnight")
    events_df = claims_df.dropna(subset=["micros"]).select(
        *_SERVICE_KEY, midnight, time_of_day.alias("time"), "claim_id"
    )
    alerts_df = _compute_alerts_for_affected_weeks(
        events_df.mapInPandas(_prereduce_busy_days, _ROUTED_SCHEMA)
    )
    table.require_schema(alerts_df)
    table.create()
    with state_on_disk(messages.sparkSession):
        return for_each_batch(
            alerts_df,
            lambda batch_df, _: _append_new_alerts(table, batch_df),
            checkpoint,
            interval,
            "update",
        )


def _compute_alerts_for_affected_weeks(routed_df: DataFrame) -> DataFrame:
    """Compute all alerts, old and new, for each service and week updated by a batch of ``_ROUTED_SCHEMA`` rows."""
    micros = F.col("midnight") + F.col("time")
    week_starts = F.array_distinct(
        F.array(
            *[
                ts - F.pmod(ts, F.lit(_MICROS_PER_WEEK))
                for ts in (micros, micros + _MICROS_PER_DAY)
            ]
        )
    )
    sorted_events = F.sort_array(
        F.collect_set(F.struct(micros.alias("micros"), "claim_id", "earlier"))
    )

    def build_alert(event: Column, index: Column) -> Column:
        previous = F.get("seen", index - 1)
        is_repeat = (previous["claim_id"] != event["claim_id"]) & (
            event["micros"] - previous["micros"] <= _MICROS_PER_DAY
        )
        previous_claim_id = F.coalesce(
            event["earlier"], F.when(is_repeat, previous["claim_id"])
        )
        return F.struct(
            event["claim_id"].alias("claim_id"),
            previous_claim_id.alias("previous_claim_id"),
        )

    return (
        routed_df.withColumn("week", F.explode(week_starts))
        .groupBy(*_SERVICE_KEY, "week", "lane")
        .agg(sorted_events.alias("seen"))
        .select(*_SERVICE_KEY, F.inline(F.transform("seen", build_alert)))
        .dropna(subset=["previous_claim_id"])
    )


def _append_new_alerts(table: Table, alerts_df: DataFrame) -> None:
    """Append only alerts that are not already in the table, so replaying a batch is idempotent."""
    with materialized(
        alerts_df.groupBy(_ALERT_KEY).agg(
            F.min("previous_claim_id").alias("previous_claim_id")
        )
    ) as candidates_df:
        if candidates_df.isEmpty():
            return
        existing_df = (
            table.spark.read.schema(table.schema)
            .parquet(table.path)
            .join(candidates_df, _ALERT_KEY, "left_semi")
        )
        table.append(candidates_df.join(existing_df, _ALERT_KEY, "left_anti"))
    if table.name:
        # foreachBatch writes in a separate session, so the file listing cached in the table's session is stale.
        table.spark.catalog.refreshTable(table.name)


def _prereduce_busy_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield ``_ROUTED_SCHEMA`` rows, reducing high-volume days so that only their boundary events go to lane 0."""
    for pdf in map(pd.DataFrame.drop_duplicates, batches):
        is_busy = pdf.groupby(_DAY_KEY)["time"].transform("size") > _BUSY_DAY_THRESHOLD
        yield pdf[~is_busy].assign(lane=0, earlier=None)
        for key, day_pdf in pdf[is_busy].groupby(_DAY_KEY):
            sorted_events = sorted(
                zip(day_pdf["time"].tolist(), day_pdf["claim_id"].tolist())
            )
            salt = 1 + zlib.crc32(repr(sorted_events).encode())
            boundary_rows = [
                (*key, *event, 0, None)
                for event in _select_boundary_events(sorted_events)
            ]
            repeat_rows = [
                (*key, 0, claim_id, salt, previous_id)
                for claim_id, previous_id in dict(
                    _find_repeat_claims(sorted_events)
                ).items()
            ]
            yield pd.DataFrame(
                [*boundary_rows, *repeat_rows], columns=_ROUTED_SCHEMA.names
            )


def _find_repeat_claims(sorted_events: list[ClaimEvent]) -> Iterator[tuple[str, str]]:
    """Yield the claim ID of each repeat event in a day, paired with the nearest preceding different claim ID."""
    last_event = previous_claim_event = None
    for time_of_day, claim_id in sorted_events:
        if last_event and last_event[1] != claim_id:
            previous_claim_event = last_event
        last_event = time_of_day, claim_id
        if previous_claim_event:
            yield claim_id, previous_claim_event[1]


def _select_boundary_events(sorted_events: list[ClaimEvent]) -> list[ClaimEvent]:
    earliest = _first_two_distinct_claims(sorted_events)
    last_time_by_claim = {
        claim_id: time_of_day for time_of_day, claim_id in sorted_events
    }
    return [
        *_first_two_distinct_claims(sorted_events[::-1]),
        *earliest,
        *((last_time_by_claim[claim_id], claim_id) for _, claim_id in earliest),
    ]


def _first_two_distinct_claims(events: list[ClaimEvent]) -> list[ClaimEvent]:
    return events[:1] + [event for event in events if event[1] != events[0][1]][:1]
