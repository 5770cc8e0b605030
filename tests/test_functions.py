"""Tests for timestamp and money functions and for JSON and CSV parsing. Corrupt lines are synthetic."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from claimtide import schemas
from claimtide.functions import money, times
from claimtide.operators import bronze, serving
from tests.helpers import make_df, message, rows
from tests.helpers import money as amount

TEXT_SCHEMA = schemas.columns(line_text=schemas.TEXT)


def evaluate(spark, texts, expression):
    """Apply ``expression`` to a ``line_text`` column of ``texts`` and return a mapping of input to result."""
    result = make_df(spark, [(text,) for text in texts], TEXT_SCHEMA).select(
        "line_text", expression(F.col("line_text"))
    )
    return dict(rows(result))


def test_parse_time_assumes_utc_unless_offset_is_given(spark):
    cases = {
        "2026-02-17T12:41:34.543621": datetime(2026, 2, 17, 12, 41, 34, 543621),
        "2026-02-17 12:41:34": datetime(2026, 2, 17, 12, 41, 34),
        "2026-02-17T12:41": datetime(2026, 2, 17, 12, 41),
        "2026-02-17": datetime(2026, 2, 17),
        "2026-02-17T12:41:34.5Z": datetime(2026, 2, 17, 12, 41, 34, 500000),
        "2026-02-17T22:00:00-05:00": datetime(2026, 2, 18, 3),
        "2026-02-17T01:00+0530": datetime(2026, 2, 16, 19, 30),
        # This time falls in a DST gap in the session time zone.
        "2026-09-27T03:00:00": datetime(2026, 9, 27, 3),
    }
    assert evaluate(spark, cases, times.parse_time) == cases


def test_parse_time_returns_null_for_invalid_iso_timestamps(spark):
    texts = [
        None,
        "",
        "now",
        "2026",
        "2026-2-3",
        "10:30:00",
        "2026-02-30",
        "0000-01-01",
        " 2026-02-03",
    ]
    texts += [
        "2026-02-03T",
        "2026-02-03T24:00:00",
        "2026-02-03T10:00:00 CET",
        "2026-02-03T10:00:00\n",
    ]
    assert set(evaluate(spark, texts, times.parse_time).values()) == {None}


def test_written_date_ignores_time_and_offset(spark):
    day = date(2026, 2, 17)
    cases = {
        "2026-02-17T23:00:00-05:00": day,
        "2026-02-17 noon": day,
        "2026-02-17": day,
    }
    cases |= dict.fromkeys(
        ["2026-02-17x", "2026-02-17\n", "2026-02-30T10:00:00", "02/17/2026", ""]
    )
    assert evaluate(spark, cases, times.written_date) == cases


def test_utc_date_floors_pre_epoch_timestamps(spark):
    actual = evaluate(
        spark,
        ["1969-12-31T23:59:59.999999"],
        lambda text: times.utc_date(times.parse_time(text)),
    )
    assert list(actual.values()) == [date(1969, 12, 31)]


def test_mean_amount_rounds_half_up(spark):
    totals_df = spark.range(1, 20_000, 2).select(
        "id", (F.col("id").cast("decimal(10,0)") / 100).alias("total")
    )
    means = rows(totals_df.select("id", money.mean_amount(F.col("total"), F.lit(32))))
    assert all(mean * 10**6 == (total * 10**4 + 16) // 32 for total, mean in means)


def test_claim_line_must_be_single_valid_json_object(spark):
    valid = '{"claim_id": "a"}'
    invalid = [
        valid[:-1],
        valid + "x",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid + "]}",
        "{'claim_id': 'a'}",
        "null",
    ]
    invalid += [
        '{"claim_id": "a", "billed_amount": NaN}',
        '{"claim_id": "a", "other": "\\q"}',
        '{"claim_id": "a",}',
    ]
    invalid += [
        valid + ",null]}",
        valid + ',null],"more":[1',
        '1],"items":[' + valid,
        valid + ',"more":[1]',
    ]
    lines = make_df(
        spark, [(text,) for text in [valid, "", " \t", *invalid]], TEXT_SCHEMA
    )
    actual = dict(
        rows(bronze.rows_from_lines(lines, "line_text"), "line_text", "claim_id")
    )
    assert actual == {valid: "a"} | dict.fromkeys(invalid)


def test_type_mismatch_does_not_affect_other_fields(spark):
    line = '{"claim_id": 7, "Patient_Id": "m", "provider_id": [1, true], "billed_amount": "9", "procedure_code": " x"}'
    actual = rows(bronze.rows_from_lines(make_df(spark, [(line,)], TEXT_SCHEMA)))
    assert actual == [("7", None, "[1,true]", " x", None, None, None, None)]


def test_number_in_string_field_is_preserved_verbatim(spark):
    tokens = [
        "1.10",
        "12345678901234567890.5",
        "1e400",
        "-0",
        '{"a":[1.50,"2"]}',
        "true",
    ]
    lines = make_df(
        spark,
        [(f'{{"claim_id": {token}, "patient_id": "7 \\" 8"}}',) for token in tokens],
        TEXT_SCHEMA,
    )
    actual = rows(bronze.rows_from_lines(lines), "claim_id", "patient_id")
    assert actual == [(token, '7 " 8') for token in sorted(tokens)]


def test_amount_requires_json_number_and_only_malformed_json_nulls_row(spark):
    cases = {
        "-1.5e2": ("b", -150.0),
        "1e400": ("b", math.inf),
        '{"x":1,"x":2}': ("b", None),
        "[3]": ("b", None),
    }
    cases |= dict.fromkeys(["01", "1.", "+1", "1,2:3"], (None, None))
    lines = {
        f'{{"claim_id":"b","billed_amount":{token}}}': row
        for token, row in cases.items()
    }
    parsed = bronze.rows_from_lines(
        make_df(spark, [(line,) for line in lines], TEXT_SCHEMA), "line_text"
    )
    assert {
        line: tuple(row)
        for line, *row in rows(parsed, "line_text", "claim_id", "billed_amount")
    } == lines


def test_schema_drift_is_detected_regardless_of_field_value(spark):
    cases = {
        '{"claim_id":"c","extra":{"x":1,"x":2}}': "extra",
        '{"claim_id":true,"billed_amount":"5","":null}': ",billed_amount,claim_id",
        '{"claim_id":"{}","billed_amount":1e400,"patient_id":null}': "",
    }
    lines = make_df(spark, [(line,) for line in cases], TEXT_SCHEMA).withColumn(
        "file_name", F.col("line_text")
    )
    assert rows(
        bronze.validate_file_schemas(lines),
        "file_name",
        "line_count",
        "offending_lines",
        "offending_fields",
    ) == [
        (line, 1, int(bool(fields)), fields) for line, fields in sorted(cases.items())
    ]


def test_every_message_produces_one_row(spark):
    values = [None, b"", b" ", b"\xff\xfe", {"claim_id": "é", "billed_amount": 3}]
    parsed = bronze.rows_from_messages(
        make_df(spark, [message(value) for value in values], schemas.MESSAGE)
    )
    assert rows(parsed, "claim_id", "billed_amount") == [(None, None)] * 4 + [
        ("é", 3.0)
    ]


def test_csv_rejection_reason_reports_first_invalid_field(spark):
    cases = {
        "": ("skipped", None),
        '"provider_id",claim_date': ("skipped", None),
        ",,,,,,": ("loaded", None),
        "p,2025-12-01,1,1,1,1": ("rejected", "field_count"),
        "p,2025-12-01,1,1,1,1,true,": ("rejected", "field_count"),
        '"p,2025-12-01,1,1,1,1,true': ("rejected", "field_count"),
        "p,12/01/2025,x,1,1,1,true": ("rejected", "bad_claim_date"),
        "p,2025-12-01,1.5,1,1,1,true": ("rejected", "bad_claims_count"),
        'p,2025-12-01,1,"1,000",1,1,true': ("rejected", "bad_total_billed"),
        "p,2025-12-01,1,1,123456789,1,true": ("rejected", "bad_avg_billed_amount"),
        "p,2025-12-01,1,1,1,1,t": ("rejected", "bad_is_billing_spike"),
    }
    lines = make_df(spark, [(text,) for text in cases], TEXT_SCHEMA).withColumn(
        "sent", F.col("line_text")
    )
    actual = rows(serving.classify_lines(lines), "sent", "outcome", "reason")
    assert {text: (outcome, reason) for text, outcome, reason in actual} == cases


def test_csv_fields_are_unquoted_and_rounded_but_not_trimmed(spark):
    lines = make_df(
        spark,
        [('" a,""b""",2025-12-01T23:00:00-05:00,-2,1.005,-0.0000005,"",TRUE',)],
        TEXT_SCHEMA,
    )
    assert rows(serving.classify_lines(lines), *schemas.DAILY_BILLING.names) == [
        (
            ' a,"b"',
            datetime(2025, 12, 2, 4),
            -2,
            amount("1.01"),
            amount("-0.000001"),
            None,
            True,
        )
    ]
