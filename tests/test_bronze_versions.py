"""Tests for bronze table corrections, version history and time travel."""

from datetime import UTC, datetime, timedelta

import pytest

from claimtide import schemas
from claimtide.operators.bronze import with_submitted_date
from claimtide.operators.silver import clean_claims
from claimtide.plans import maintenance
from claimtide.plans.corrections import apply_corrections, read_correction_history
from claimtide.queries.history import bronze_correction_walkthrough
from claimtide.runtime.folders import Folder
from tests.helpers import Stop, claim, query_expected_rows, make_df, rows, stop_at


def make_bronze_df(spark, *claims):
    return with_submitted_date(make_df(spark, claims))


def make_corrections_df(spark, *corrections):
    """Build a corrections DataFrame from (claim ID, amount, day of April 2026) tuples."""
    records = [
        (i, claim_id, amount, datetime(2026, 4, day, 9))
        for i, (claim_id, amount, day) in enumerate(corrections)
    ]
    return make_df(spark, records, schemas.CORRECTION)


def collect_amounts(df):
    return [amount for (amount,) in rows(df, "billed_amount")]


def test_new_table_has_no_versions(lake):
    assert rows(lake.bronze.read()) == rows(read_correction_history(lake.bronze)) == []
    with pytest.raises(LookupError):
        lake.bronze.read(0)


def test_all_versions_stay_readable_and_parquet_reader_sees_latest(spark, lake):
    table = lake.bronze
    table.append(
        make_bronze_df(spark, claim(amount=1.0), claim(amount=2.0, at="2026-01-02"))
    )
    apply_corrections(table, make_corrections_df(spark, ("c1", 50.0, 1)))
    table.append(make_bronze_df(spark, claim(amount=3.0)))
    for _ in range(2):
        assert [collect_amounts(table.read(version)) for version in range(3)] == [
            [1, 2],
            [50, 50],
            [3, 50, 50],
        ]
        maintenance.compact(table.table)
    assert collect_amounts(spark.read.parquet(table.path)) == [3, 50, 50]
    assert rows(
        table.amount_changes(0, 2), "old_billed_amount", "new_billed_amount"
    ) == [(1, 50), (2, 50)]
    history = [
        (row.operation, row.table_rows)
        for row in read_correction_history(table).collect()
    ]
    assert history == [("APPEND", 2), ("UPDATE", 2), ("APPEND", 3)]


def test_correction_rewrites_only_affected_date_partitions(spark, lake):
    lake.bronze.append(make_bronze_df(spark, claim("c1", at=None), claim("c2")))
    original_files = set(rows(lake.bronze.table.files()))
    apply_corrections(lake.bronze, make_corrections_df(spark, ("c1", 5.0, 1)))
    assert len(original_files & set(rows(lake.bronze.table.files()))) == 1
    assert collect_amounts(lake.bronze.read()) == [5, 100]


def test_redelivery_preserves_corrected_amount(spark, lake):
    table = lake.bronze
    batch_df = make_bronze_df(spark, claim(amount=5000.0, patient=None))
    table.append(batch_df)
    apply_corrections(table, make_corrections_df(spark, ("c1", 100.0, 1)))
    table.append(batch_df)
    assert collect_amounts(clean_claims(table.read())) == [100]
    table.restore(0)
    table.append(batch_df)
    assert collect_amounts(table.read()) == [5000] * 3


@pytest.mark.parametrize("backdated", [False, True])
def test_time_travel_by_timestamp_ignores_later_writes(spark, lake, backdated):
    table = lake.bronze
    table.append(make_bronze_df(spark, claim("c1")))
    as_of = datetime.now(UTC)
    table.append(make_bronze_df(spark, claim("c2")))
    apply_corrections(table, make_corrections_df(spark, ("c1", 5.0, 1)), backdated)
    assert rows(table.read(table.version_at(as_of)), "claim_id", "billed_amount") == [
        ("c1", 100)
    ]
    assert [table.version_at(as_of + timedelta(days)) for days in (-1, 10_000)] == [
        0,
        2,
    ]


@pytest.mark.parametrize(
    ("rename", "still_due"), [(1, 4), (4, 0)], ids=["before the switch", "during it"]
)
def test_restart_applies_daily_corrections_exactly_once(
    spark, lake, monkeypatch, rename, still_due
):
    table = lake.bronze
    corrections_df = make_corrections_df(
        spark, ("c1", 5.0, 1), ("c1", None, 2), (None, 1.0, 3), ("c1", None, 4)
    )
    table.overwrite(make_bronze_df(spark, claim(), claim()))
    with stop_at(monkeypatch, Folder, "move_to", call=rename), pytest.raises(Stop):
        apply_corrections(table, corrections_df)
    assert collect_amounts(table.read()) == [100 if still_due else None] * 2
    assert [
        apply_corrections(table, corrections_df),
        apply_corrections(table, corrections_df),
    ] == [still_due, 0]
    history = (
        read_correction_history(table)
        .select("version_no", "rows_matched", "rows_changed")
        .collect()
    )
    assert history == [(0, 0, 0), (1, 2, 2), (2, 2, 2), (3, 0, 0), (4, 2, 0)]


def test_late_arriving_correction_is_applied_without_rewriting_history(spark, lake):
    table = lake.bronze
    table.overwrite(make_bronze_df(spark, claim("c1"), claim("c2")))
    apply_corrections(table, make_corrections_df(spark, ("c1", 5.0, 3)), backdated=True)
    assert (
        apply_corrections(
            table,
            make_corrections_df(spark, ("c1", 5.0, 3), ("c2", 7.0, 1)),
            backdated=True,
        )
        == 1
    )
    assert collect_amounts(table.read()) == [5, 7]
    assert rows(table.applied_requests(), "correction_id", "version") == [
        (0, 1),
        (1, 2),
    ]
    assert table.version_at(datetime(2026, 4, 2)) == 0


def test_restore_creates_new_version_and_is_idempotent(spark, lake):
    table = lake.bronze
    corrections_df = make_corrections_df(
        spark, ("c1", None, 1), ("c1", 9.0, 2), ("c2", 8.0, 2)
    )
    table.overwrite(make_bronze_df(spark, claim("c1"), claim("c2")))
    for _ in range(2):
        apply_corrections(table, corrections_df)
        table.restore(1)
    assert [collect_amounts(table.read(version)) for version in range(4)] == [
        [100, 100],
        [None, 100],
        [8, 9],
        [None, 100],
    ]
    assert rows(
        read_correction_history(table), "version_no", "operation", "restored_version"
    )[-1] == (3, "RESTORE", 1)


def test_overwrite_resets_version_history(spark, lake):
    for _ in range(2):
        lake.bronze.append(make_bronze_df(spark, claim()))
    with pytest.raises(ValueError, match="doesn't follow"):
        lake.bronze.amount_changes(1, 0)
    lake.bronze.overwrite(make_bronze_df(spark, claim()))
    with pytest.raises(LookupError, match="no version 1"):
        lake.bronze.amount_changes(0, 1)


def test_walkthrough_returns_original_and_corrected_versions(spark, data_dir):
    ingested = query_expected_rows(
        data_dir, "bronze_batch_ingest", "claim_id, billed_amount"
    )
    target_id = min(claim_id for claim_id, _ in ingested if claim_id)
    amounts = [amount for claim_id, amount in ingested if claim_id == target_id]
    original, corrected = rows(bronze_correction_walkthrough(spark, data_dir))
    assert original[:2] + original[3:] == (
        0,
        "WRITE",
        len(ingested),
        target_id,
        len(amounts),
        amounts[-1],
    )
    assert corrected[:2] + corrected[3:] == (
        1,
        "UPDATE",
        len(ingested),
        target_id,
        len(amounts),
        275,
    )
    assert original[2] <= corrected[2]
