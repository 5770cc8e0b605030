"""Tests for line reading, ingestion, publishing and serving loads using files on disk. Corrupt lines are synthetic."""

import gzip
import json
import os
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.plans import ingest, serving
from claimtide.queries.ingest import claim_message_publish
from claimtide.sources.datasets import Dataset
from claimtide.sources.line_files import numbered, read_lines, restore_files
from claimtide.sources.tables import SchemaMismatchError, Table
from claimtide.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.awkward_data import CSV_HEADER
from tests.helpers import claim, make_df, local_path, money, rows, run_sql, settings


def write_file(path, lines, day=1):
    """Write lines to a file, gzipped if it ends in ``.gz``, and set its mtime to the given day of January 2026."""
    data = "".join(
        f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
    ).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    os.utime(path, (datetime(2026, 1, day, tzinfo=UTC).timestamp(),) * 2)
    return str(path)


def make_csv_line(provider, day, count):
    return f"{provider},2025-12-{day:02d},{count},1.00,1,1,false"


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    files = {
        "big.txt": [f"line {n}" if n % 9 else "" for n in range(3000)],
        "sub folder/a+b%.txt.gz": ["x", "y\r"],
    }
    for name, lines in files.items():
        write_file(tmp_path / "in box" / name, lines)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        with numbered(read_lines(spark, str(tmp_path / "in box"))) as lines:
            actual = rows(lines, "file_name", "line_no", "line_text", "sent_at")
    assert actual == [
        (name, line_no, line.removesuffix("\r"), datetime(2026, 1, 1))
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def restore_and_read_lines(archive, folder, part_lines):
    restore_files(archive, str(folder), "landed_at", part_lines)
    with numbered(read_lines(archive.sparkSession, str(folder))) as lines:
        return rows(lines, "file_name", "line_no", "sent_at", "line_text")


def test_archive_round_trips_through_multipart_restore(spark, data_dir, tmp_path):
    archive = Dataset(spark, data_dir).landing_lines
    assert restore_and_read_lines(archive, tmp_path / "files", part_lines=100) == rows(
        archive
    )


def test_restore_groups_sparse_lines_and_long_file_names_in_one_partition(
    spark, tmp_path
):
    contiguous = [
        ("whole", line_no, datetime(2026, 1, 1), f"line {line_no}")
        for line_no in range(1, 6)
    ]
    sparse = [
        ("sparse", day * 10**15, datetime(2026, 1, day), "a/b\r" if day % 2 else "")
        for day in range(1, 30)
    ]
    archive = make_df(
        spark,
        [*contiguous, *sparse, ("é" * 200, 1, datetime(2026, 1, 1), "x")],
        schemas.LANDING_LINE,
    )
    assert restore_and_read_lines(archive, tmp_path / "files", part_lines=3) == rows(
        archive
    )
    first_partition, _, fallback_partition = sorted((tmp_path / "files").glob("part=*"))
    assert [file.read_text() for file in first_partition.glob("*.txt")] == [
        "line 1\nline 2\nline 3\n"
    ]
    assert fallback_partition.name == "part=loose"


def test_restore_handles_file_names_spark_treats_as_hidden(spark, tmp_path):
    names = ["x.jsonl._COPYING_", "_first", ".second"]
    archive = make_df(
        spark,
        [(name, 1, datetime(2026, 1, 1), "x") for name in names],
        schemas.LANDING_LINE,
    )
    assert restore_and_read_lines(archive, tmp_path / "files", part_lines=3) == rows(
        archive
    )


def test_repeated_ingest_appends_duplicates(lake, tmp_path):
    source = write_file(tmp_path / "claims.jsonl", [claim(), "", "{cut"])
    assert [ingest.ingest_files(source, lake.bronze) for _ in range(2)] == [2, 2]
    assert (
        rows(lake.bronze.read(), "claim_id", "submitted_date")
        == [(None, None)] * 2 + [("c1", date(2026, 1, 1))] * 2
    )
    assert {
        local_path(file).parent.name
        for (file,) in rows(lake.bronze.table.files(), "data_file")
    } == {
        "submitted_date=2026-01-01",
        "submitted_date=__HIVE_DEFAULT_PARTITION__",
    }


def test_schema_drift_rejects_entire_file(lake, tmp_path):
    write_file(tmp_path / "in" / "a" / "claims.jsonl", [claim("kept"), "{cut"])
    write_file(
        tmp_path / "in" / "b" / "claims.jsonl",
        [claim("lost"), claim("drifted", amount="9") | {"payer": None}],
    )
    validation_df = ingest.ingest_conforming_files(str(tmp_path / "in"), lake.bronze)
    assert rows(validation_df) == [
        ("a/claims.jsonl", 2, 0, "", True, 2),
        ("b/claims.jsonl", 2, 1, "billed_amount,payer", False, 0),
    ]
    assert rows(lake.bronze.read(), "claim_id") == [(None,), ("kept",)]


def test_stream_output_is_appended_only_after_validation(spark, lake, tmp_path):
    stream_table = Table(spark, str(tmp_path / "streamed"), schemas.BRONZE)
    ingest.ingest_files(write_file(tmp_path / "claims.jsonl", [claim()]), stream_table)
    with pytest.raises(ingest.IncompleteStreamError):
        ingest.append_verified(stream_table, 2, lake.bronze)
    with pytest.raises(SchemaMismatchError):
        ingest.append_verified(stream_table, 1, lake.bronze, ingest_path="stream")
    assert (
        ingest.append_verified(stream_table, 1, lake.bronze)
        == lake.bronze.read().count()
        == 1
    )


def test_json_objects_are_published_as_messages_partitioned_by_key(spark, data_dir):
    messages = claim_message_publish(spark, data_dir)
    _, expected = run_sql(
        data_dir,
        """select file_name, line_no,
            if(json_type(claim, 'claim_id') = 'VARCHAR', nullif(claim ->> 'claim_id', ''), null), line_text
        from (select *, try_cast(line_text as json) as claim from landing_lines)
        where json_type(claim) = 'OBJECT'""",
    )
    assert rows(messages.drop("partition_no")) == expected
    key_partitions = set(
        rows(messages.filter(F.col("msg_key").isNotNull()), "msg_key", "partition_no")
    )
    assert len(key_partitions) == len(dict(key_partitions))
    assert {partition for _, partition in key_partitions} == set(range(6))


def test_open_topic_parses_addresses():
    assert open_topic("kafka://a:1,b:2/claims") == KafkaTopic("a:1,b:2", "claims")
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError, match="kafka://"):
        open_topic("kafka://a:1")


def test_append_skips_loaded_files_unless_forced(lake, tmp_path):
    input_dir = tmp_path / "inbox"
    write_file(
        input_dir / "a.csv.gz",
        [CSV_HEADER, make_csv_line("p", 1, 1), make_csv_line("p", 2, "many")],
    )
    assert serving.append_files(lake, str(input_dir)) == 1
    write_file(
        input_dir / "b.csv", [make_csv_line("p", 1, 2), make_csv_line("p", 2, 2)]
    )
    assert [
        serving.append_files(lake, str(input_dir), force)
        for force in (False, False, True)
    ] == [2, 0, 3]
    quarantined = rows(
        lake.rejected_lines.read(), "file_name", "line_no", "line_text", "reason"
    )
    assert (
        quarantined
        == [("a.csv.gz", 3, make_csv_line("p", 2, "many"), "bad_claims_count")] * 2
    )


@pytest.mark.parametrize("order", [["old", "new", "new"], ["new", "old"]])
def test_upserts_are_order_independent(lake, tmp_path, order):
    write_file(
        tmp_path / "old" / "z.csv",
        [make_csv_line("p", 1, 1), make_csv_line("q", 1, 1)],
        day=1,
    )
    write_file(
        tmp_path / "new" / "a.csv",
        [make_csv_line("p", 1, 9), make_csv_line("p", 1, "")],
        day=2,
    )
    for name in order:
        serving.upsert_files(lake, str(tmp_path / name))
    assert rows(lake.serving_upserted.read(), "provider_id", "claims_count") == [
        ("p", None),
        ("q", 1),
    ]


def test_replace_days_deletes_stale_rows_and_preserves_other_partitions(lake, tmp_path):
    table = lake.serving_by_day
    full_export = [
        make_csv_line("p", 1, 1),
        make_csv_line("p", 2, 1),
        make_csv_line("q", 2, 1),
    ]
    serving.replace_days(lake, write_file(tmp_path / "a.csv", full_export))
    files = set(rows(table.files()))
    for _ in range(2):
        serving.replace_days(
            lake, write_file(tmp_path / "b.csv", [make_csv_line("p", 2, 5)], day=2)
        )
    assert rows(table.read(), "provider_id", "claims_count") == [("p", 1), ("p", 5)]
    assert len(files & set(rows(table.files()))) == 1


@pytest.mark.parametrize("load", [serving.upsert_files, serving.replace_days])
def test_exports_are_loaded_in_chronological_order(lake, tmp_path, monkeypatch, load):
    for day in range(1, 14):
        write_file(tmp_path / "inbox" / f"{day}.csv", [make_csv_line("p", 1, day)], day)
    loaded_counts = []
    original_replace = Table.replace_partitions

    def replace_spy(table, export):
        count = original_replace(table, export)
        loaded_counts.extend(rows(table.read(), "claims_count"))
        return count

    monkeypatch.setattr(Table, "replace_partitions", replace_spy)
    load(lake, str(tmp_path / "inbox"))
    assert loaded_counts == [(day,) for day in range(1, 14)]


def test_upsert_does_not_rewrite_unaffected_partitions(lake, tmp_path):
    serving.upsert_files(
        lake,
        write_file(
            tmp_path / "a.csv", [make_csv_line("p", 1, 1), make_csv_line("p", 2, 1)]
        ),
    )
    files = set(rows(lake.serving_upserted.files()))
    serving.upsert_files(
        lake, write_file(tmp_path / "b.csv", [make_csv_line("q", 2, 5)], day=2)
    )
    assert (
        lake.serving_upserted.read().count(),
        len(files & set(rows(lake.serving_upserted.files()))),
    ) == (3, 1)


def test_export_overwrites_previous_and_round_trips_through_load(spark, lake):
    daily_values = (
        datetime(2026, 1, 1),
        1,
        money("0.00"),
        money("0.000001"),
        money("0.0000000001"),
        False,
    )
    lake.export.overwrite(
        make_df(spark, [("earlier", *daily_values)], schemas.DAILY_BILLING)
    )
    daily = make_df(
        spark,
        [(name, *daily_values) for name in (' a,"b"\t', "é\\", "\\N")],
        schemas.DAILY_BILLING,
    )
    lake.export.overwrite(daily)
    folder = lake.export.path
    texts = [
        gzip.decompress(file.read_bytes()).decode()
        for file in local_path(folder).glob("*.gz")
    ]
    assert {text.split("\n")[0] for text in texts} == {CSV_HEADER}
    serving.append_files(lake, folder)
    assert (
        rows(lake.serving.read(), *daily.columns)
        == rows(lake.export.read())
        == rows(daily)
    )
    assert rows(lake.rejected_lines.read()) == []
