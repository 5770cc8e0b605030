"""Streaming jobs compared with batch results, across multiple micro-batches and injected failures."""

import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators.bronze import rows_from_lines, with_submitted_date
from claimtide.operators.serving import aggregate_load_log_by_file
from claimtide.plans import incremental
from claimtide.plans.corrections import apply_corrections
from claimtide.queries.streams import stream_repeat_billing_alerts
from claimtide.sources.datasets import Dataset
from claimtide.sources.line_files import restore_files
from claimtide.sources.merged_table import MergedTable
from claimtide.sources.tables import Table
from claimtide.sources.topics import FolderTopic
from claimtide.streaming import autoload, billing, claims, repeats, watches
from claimtide.streaming.batches import UNTIL_DRAINED
from tests.helpers import claim, query_expected_rows, make_df, message, rows, stop_at


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def messages(spark, data, tmp_path):
    """Return all messages, shuffled, as a stream of three micro-batches."""
    topic = FolderTopic(str(tmp_path / "topic"), batch_bytes=1)
    records = rows(data.messages)
    random.Random(2).shuffle(records)
    for batch_index in range(3):
        topic.send(
            make_df(spark, records[batch_index::3], schemas.MESSAGE).repartition(1)
        )
    return topic.read_stream(spark)


@pytest.fixture
def run_with_a_stop(monkeypatch, lake):
    """Return a runner that fails a stream after its n-th table write, before the batch commits, then restarts it."""

    def run(start_stream, *args, fail_after_write=2):
        with stop_at(monkeypatch, Table, "publish", call=fail_after_write, after=True):
            with pytest.raises(StreamingQueryException, match="Stop"):
                start_stream(
                    *args, lake.checkpoint("job"), UNTIL_DRAINED
                ).awaitTermination()
        start_stream(*args, lake.checkpoint("job"), UNTIL_DRAINED).awaitTermination()

    return run


@pytest.fixture
def run_last_batch_twice(lake):
    """Return a runner that replays the last micro-batch by deleting its commit file, simulating a pre-commit crash."""

    def run(start_stream, *args):
        start_stream(*args, lake.checkpoint("job"), UNTIL_DRAINED).awaitTermination()
        commits_dir = Path(lake.checkpoint("job"), "commits")
        last_commit = max(file.name for file in commits_dir.glob("[0-9]"))
        for name in (last_commit, f".{last_commit}.crc"):
            (commits_dir / name).unlink()
        start_stream(*args, lake.checkpoint("job"), UNTIL_DRAINED).awaitTermination()

    return run


@pytest.fixture
def without_reading_tables(monkeypatch):
    return stop_at(monkeypatch, MergedTable, "_stored")


def assert_repeat_alerts(alerts, data_dir):
    candidate_pairs = query_expected_rows(data_dir, "repeating_messages")
    assert [alert[:4] for alert in alerts] == sorted(
        {pair[:4] for pair in candidate_pairs}
    )
    assert set(alerts) <= set(candidate_pairs)


def test_bronze_ingests_each_message_exactly_once(
    lake, messages, awkward_dir, run_last_batch_twice
):
    run_last_batch_twice(claims.start_bronze_ingest, messages, lake.streamed)
    for _ in range(2):
        claims.append_streamed_to_bronze(lake)
    assert (
        rows(lake.streamed.read())
        == rows(lake.bronze.read())
        == query_expected_rows(awkward_dir, "bronze_stream_ingest")
    )


def test_silver_upsert_matches_batch_result(
    lake, data, messages, awkward_dir, run_with_a_stop, without_reading_tables
):
    incremental.initialize_silver(lake, data.claims)
    with without_reading_tables:
        run_with_a_stop(claims.start_silver_upsert, messages, lake)
    assert rows(incremental.read_silver(lake)) == query_expected_rows(
        awkward_dir, "stream_silver_upsert"
    )


def test_daily_billing_matches_batch_result(
    spark, lake, data, awkward_dir, tmp_path, run_with_a_stop, monkeypatch
):
    topic = FolderTopic(str(tmp_path / "topic"))
    records = rows(data.messages)
    random.Random(2).shuffle(records)
    with stop_at(monkeypatch, MergedTable, "_stored"):
        for batch_index in range(2):
            topic.send(make_df(spark, records[batch_index::2], schemas.MESSAGE))
            run_with_a_stop(
                billing.start_daily_billing,
                topic.read_stream(spark),
                lake,
                fail_after_write=1,
            )
    actual = rows(lake.streamed_daily.read(), *schemas.DAILY_BILLING.names)
    assert actual == query_expected_rows(awkward_dir, "stream_daily_billing")


def test_replay_does_not_duplicate_price_alerts(
    lake, data, messages, awkward_dir, tmp_path, run_last_batch_twice
):
    args = (messages, data.catalog, lake.price_alerts)
    run_last_batch_twice(watches.start_price_alerts, *args)
    FolderTopic(str(tmp_path / "topic")).send(data.messages.repartition(1))
    watches.start_price_alerts(
        *args, lake.checkpoint("job"), UNTIL_DRAINED
    ).awaitTermination()
    assert rows(lake.price_alerts.read()) == query_expected_rows(
        awkward_dir, "stream_overpriced_claim_alerts"
    )


def test_repeat_alerts_reference_a_repeated_claim(spark, data_dir):
    assert_repeat_alerts(rows(stream_repeat_billing_alerts(spark, data_dir)), data_dir)


def test_repeat_alerts_do_not_depend_on_arrival_order(
    spark, lake, tmp_path, run_last_batch_twice
):
    rng = random.Random(3)
    topic = FolderTopic(str(tmp_path / "claim_messages.parquet"), batch_bytes=1)

    def make_random_claim():
        submitted_at = datetime(2026, 1, 1) + timedelta(
            hours=8 * rng.randrange(14), microseconds=rng.randrange(2)
        )
        return claim(
            rng.choice("abcd"),
            at=submitted_at.isoformat(),
            patient=f"m{rng.randrange(60)}",
        )

    for _ in range(3):
        topic.send(
            make_df(
                spark,
                [message(make_random_claim()) for _ in range(120)],
                schemas.MESSAGE,
            ).repartition(1)
        )
    run_last_batch_twice(
        repeats.start_repeat_alerts, topic.read_stream(spark), lake.repeat_alerts
    )
    assert_repeat_alerts(rows(lake.repeat_alerts.read()), str(tmp_path))


def test_repeat_alerts_are_complete_for_hot_keys(
    spark, lake, tmp_path, run_last_batch_twice
):
    rng = random.Random(4)
    topic = FolderTopic(str(tmp_path / "claim_messages.parquet"), batch_bytes=1)

    def make_random_claim():
        submitted_at = datetime(2026, 1, rng.choice([1, 2, 5])) + timedelta(
            minutes=rng.randrange(1440)
        )
        return claim(
            f"c{rng.randrange(400)}",
            at=submitted_at.isoformat(),
            patient=f"m{rng.randrange(4)}",
        )

    for _ in range(2):
        topic.send(
            make_df(
                spark,
                [message(make_random_claim()) for _ in range(200)],
                schemas.MESSAGE,
            ).repartition(1)
        )
    run_last_batch_twice(
        repeats.start_repeat_alerts, topic.read_stream(spark), lake.repeat_alerts
    )
    assert_repeat_alerts(rows(lake.repeat_alerts.read()), str(tmp_path))


def test_hot_key_sends_few_rows_to_state_and_distributes_the_rest():
    service_day = dict.fromkeys(schemas.SERVICE.names, "busy") | {"midnight": 0}
    time_ranges = [range(start, start + 1000) for start in range(0, 5000, 1000)]
    batches = (
        pd.DataFrame(service_day | {"time": times, "claim_id": list(map(str, times))})
        for times in time_ranges
    )
    lane_counts = pd.concat(repeats._prereduce_busy_days(batches))[
        "lane"
    ].value_counts()
    assert lane_counts[0] <= 30 and lane_counts.max() < 1000


def test_hourly_counts_accumulate_across_batches(
    lake, messages, awkward_dir, run_with_a_stop
):
    run_with_a_stop(watches.start_monitor, messages, lake.stream_hours)
    assert rows(lake.stream_hours.read()) == query_expected_rows(
        awkward_dir, "stream_ingest_monitor"
    )


def test_autoload_loads_each_file_exactly_once(
    lake, data, awkward_dir, tmp_path, run_with_a_stop
):
    inbox = tmp_path / "inbox"
    is_first = F.col("file_name") == "full.csv"
    for subdir, predicate in (("first", is_first), ("second", ~is_first)):
        restore_files(
            data.export_lines.where(predicate), str(inbox / subdir), "exported_at"
        )
        run_with_a_stop(autoload.start_autoload, str(inbox), lake, fail_after_write=1)
    expected = query_expected_rows(awkward_dir, "stream_serving_autoload")
    assert rows(aggregate_load_log_by_file(lake.load_log.read())) == expected
    assert lake.serving.read().count() == sum(row[1] for row in expected)
    assert lake.rejected_lines.read().count() == sum(row[2] for row in expected)


def test_processing_time_trigger_keeps_ingesting_new_messages(spark, lake, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.send(make_df(spark, [message(claim("a"))], schemas.MESSAGE))
    query = claims.start_bronze_ingest(
        topic.read_stream(spark), lake.streamed, lake.checkpoint("job"), "1 second"
    )
    try:
        query.processAllAvailable()
        topic.send(make_df(spark, [message(claim("b"))], schemas.MESSAGE))
        deadline = time.monotonic() + 60
        while lake.streamed.read().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert rows(lake.streamed.read(), "claim_id") == [("a",), ("b",)]


def test_late_arriving_row_does_not_restore_voided_claim(spark, lake):
    tombstone = claim(amount=0.0, at="2026-01-05")
    updates = [
        claim(at="2026-01-02"),
        tombstone,
        claim(at="2026-01-03"),
        claim(at="2026-01-06"),
    ]
    snapshots = []
    for update in updates:
        incremental.merge_into_silver(lake, make_df(spark, [update]))
        snapshots.append(
            [
                submitted_at.day
                for (submitted_at,) in rows(
                    incremental.read_silver(lake), "submitted_at"
                )
            ]
        )
    assert snapshots == [[2], [], [], [6]]


def test_merging_the_same_files_is_idempotent(lake, data, awkward_dir):
    incremental.initialize_missing_tables(lake, data.claims)
    change_counts = []
    for _ in range(2):
        merged_count = incremental.merge_into_silver(
            lake, rows_from_lines(data.landing_lines)
        )
        change_counts.append((merged_count, incremental.refresh_daily(lake)))
        lake.merged_silver.drop_outdated()
    assert min(change_counts[0]) > 0 and change_counts[1] == (0, 0)
    assert rows(
        lake.merged_daily.read(), *schemas.DAILY_BILLING.names
    ) == query_expected_rows(awkward_dir, "landing_to_gold_run")


def test_correction_does_not_overwrite_revision_missing_from_bronze(spark, lake):
    bronze_claims = [claim("revised"), claim("lowered"), claim("undated", at=None)]
    lake.bronze.append(with_submitted_date(make_df(spark, bronze_claims)))
    incremental.initialize_silver(lake, lake.bronze.read())
    incremental.merge_into_silver(
        lake, make_df(spark, [claim("revised", 7.0, "2026-01-09")])
    )
    corrections = [
        (index, row["claim_id"], 5.0, datetime(2026, 2, 1))
        for index, row in enumerate(bronze_claims)
    ]
    apply_corrections(lake.bronze, make_df(spark, corrections, schemas.CORRECTION))
    assert [incremental.propagate_corrections(lake) for _ in range(2)] == [2, 0]
    assert incremental.merge_into_silver(lake, make_df(spark, bronze_claims)) == 0
    actual = rows(incremental.read_silver(lake), "claim_id", "billed_amount")
    assert actual == [("lowered", 5), ("revised", 7), ("undated", 5)]
