"""Tests for Table and MergedTable: read consistency during and after writes."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.operators.changes import build_change_report
from claimtide.runtime.folders import Folder
from claimtide.sources.merged_table import MergedTable
from claimtide.sources.tables import SchemaMismatchError, Table, replace_tables
from tests.helpers import Stop, make_df, rows, stop_at

NOTE_SCHEMA = schemas.columns(day=schemas.DATE, note=schemas.TEXT)
MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


@pytest.fixture
def notes(spark):
    return lambda *records: make_df(spark, records, NOTE_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), NOTE_SCHEMA, partition_by="day")


def collect_notes(df):
    return "".join(note for (note,) in rows(df, "note"))


def test_new_table_is_empty(table):
    assert rows(table.read()) == rows(table.files()) == []
    assert not table.exists()


def test_table_directory_holds_only_current_rows_and_replaced_files_are_archived(
    spark, table, notes, tmp_path
):
    steps = [
        (table.append, [(MONDAY, "a"), (None, "b")], "ab"),
        (table.append, [(TUESDAY, "c")], "abc"),
        (table.replace_partitions, [(MONDAY, "d"), (None, "e")], "cde"),
        (table.overwrite, [(MONDAY, "f")], "f"),
    ]
    for write, records, expected in steps:
        assert write(notes(*records)) == len(records)
        assert (
            collect_notes(table.read())
            == collect_notes(spark.read.parquet(table.path))
            == expected
        )
    assert (
        collect_notes(
            spark.read.parquet(
                str(tmp_path / "_a table/replaced"), recursiveFileLookup=True
            )
        )
        == "abcde"
    )


def test_table_can_be_overwritten_with_rows_read_from_it(table, notes):
    table.overwrite(notes((MONDAY, "a")))
    table.overwrite(table.read().withColumn("note", F.upper("note")))
    assert collect_notes(table.read()) == "A"


@pytest.mark.parametrize("write", ["append", "overwrite", "replace_partitions"])
def test_failed_write_is_not_visible_to_readers(table, notes, write):
    table.overwrite(notes((MONDAY, "a")))
    with pytest.raises(PySparkException, match="broken"):
        getattr(table, write)(
            notes((MONDAY, "b")).withColumn(
                "note", F.raise_error(F.lit("broken")).cast("string")
            )
        )
    table.stage(notes((MONDAY, "never published")))
    assert rows(table.read()) == [(MONDAY, "a")]


@pytest.mark.parametrize("whole", [False, True])
def test_failed_multi_table_write_leaves_all_tables_unchanged(
    spark, tmp_path, table, notes, whole
):
    other_table = Table(spark, str(tmp_path / "other"), NOTE_SCHEMA, "day")
    failing_df = notes((MONDAY, "b")).withColumn(
        "note", F.raise_error(F.lit("broken")).cast("string")
    )
    with pytest.raises(PySparkException, match="broken"):
        replace_tables({table: notes((MONDAY, "a")), other_table: failing_df}, whole)
    assert not table.exists() and not other_table.exists()


@pytest.mark.parametrize(
    ("write", "after"), [("overwrite", "xy"), ("replace_partitions", "cxy")]
)
def test_replacement_is_atomic_when_interrupted_at_any_rename(
    table, notes, monkeypatch, write, after
):
    for rename_number in range(1, 4 if write == "overwrite" else 8):
        table.overwrite(notes((MONDAY, "a"), (TUESDAY, "b"), (None, "c")))
        with stop_at(monkeypatch, Folder, "move_to", call=rename_number), pytest.raises(
            Stop
        ):
            getattr(table, write)(notes((MONDAY, "x"), (TUESDAY, "y")))
        assert collect_notes(table.read()) == ("abc" if rename_number == 1 else after)
    table.append(notes((MONDAY, "z")))
    assert collect_notes(table.spark.read.parquet(table.path)) == after + "z"


def test_append_rejects_schema_mismatch(spark, table, notes):
    valid_df = notes((MONDAY, "a"))
    table.append(valid_df.select("note", "day"))
    wrong_type_dfs = [valid_df.withColumn("note", F.lit(1))]
    wrong_column_dfs = [
        valid_df.drop("day"),
        valid_df.withColumn("extra", F.lit(1)),
        valid_df.toDF("day", "Note"),
    ]
    for invalid_df in wrong_type_dfs + wrong_column_dfs:
        with pytest.raises(SchemaMismatchError):
            table.append(invalid_df)
    with pytest.raises(SchemaMismatchError):
        Table(spark, table.path, wrong_type_dfs[0].schema, "day").append(
            wrong_type_dfs[0]
        )
    assert rows(table.read()) == [(MONDAY, "a")]


def test_merges_insert_update_and_delete(spark, tmp_path, notes):
    table = MergedTable(spark, str(tmp_path / "merged table"), NOTE_SCHEMA, ["day"])
    table.start(notes((MONDAY, "a"), (TUESDAY, "b")))
    assert table.merge(notes((MONDAY, "c"), (date(2026, 1, 7), "d"))) == 2
    assert table.merge(notes((TUESDAY, "b")).withColumn("is_deleted", F.lit(True))) == 1
    assert (table.merge(notes()), table.last_merge(), collect_notes(table.read())) == (
        0,
        3,
        "cd",
    )
    report = rows(build_change_report(table.changes(after=0), ["note"]))
    assert report == [("b", "delete"), ("c", "update"), ("d", "insert")]
    assert rows(table.changes(after=0, through=1), "before.note", "after.note") == [
        (None, "d"),
        ("a", "c"),
    ]
    assert rows(table.read(among=notes((MONDAY, "")))) == [(MONDAY, "c")]


def test_merge_retried_with_same_number_replaces_previous_attempt(
    spark, tmp_path, notes
):
    table = MergedTable(spark, str(tmp_path / "merged"), NOTE_SCHEMA, ["day"])
    for merge_number, note in [(0, "a"), (1, "b"), (1, "c")]:
        table.merge(notes((MONDAY, note)), merge_number)
    assert (
        collect_notes(table.read()),
        collect_notes(spark.read.parquet(table.path)),
    ) == ("c", "ac")


def test_outdated_rows_can_be_dropped(spark, tmp_path, notes):
    table = MergedTable(spark, str(tmp_path / "merged"), NOTE_SCHEMA, ["day"])
    for note in "abc":
        table.merge(notes((MONDAY, note)))
    table.drop_outdated()
    assert collect_notes(spark.read.parquet(table.path)) == "c"
    table.merge(notes((MONDAY, "d")))
    assert rows(table.changes(after=2), "before.note", "after.note") == [("c", "d")]
    with pytest.raises(ValueError, match="started anew"):
        table.changes(after=1)
