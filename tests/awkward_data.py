"""Small, low-cardinality input tables in which ties, nulls and edge cases often occur together.

All data is synthetic, including the deliberately corrupted lines.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimtide import schemas
from tests.helpers import make_arrow_table, claim, message

SCHEMAS = {
    "claims_submitted": schemas.CLAIM,
    "landing_lines": schemas.LANDING_LINE,
    "claim_messages": schemas.MESSAGE,
    "export_lines": schemas.EXPORT_LINE,
    "claim_corrections": schemas.CORRECTION,
    "claim_audits": schemas.AUDIT,
    "procedure_catalog": schemas.PROCEDURE,
}

CATALOG = [
    ("AA100", "Visit", 10.0, 100.0),
    ("BB200", "Scan", 400.005, 1500.0),
    ("CC300", "Test", 1.0, 33.33),
    ("ZZ000", "Free advice", 0.0, 0.0),
]
EDGE_CASE_IDS = [None, "", " ", "C1", "c1 ", "é", "\U0001f600", "～"]
EDGE_CASE_PROVIDERS = [
    None,
    "",
    "   ",
    " p1 ",
    "P1",
    "p1\t",
    " p2",
    'a,"b"',
    '"',
    "x\\",
    "#1",
    "line\nbreak",
    "ü",
]
EDGE_CASE_CODES = [None, "", " AA100 ", "aa100", "BB200\t", "ZZ000", "QQ999"]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -5.0,
    0.004,
    0.005,
    1.005,
    2.675,
    1e-9,
    1500.0,
    99999999.994,
    99999999.995,
    999999999.99,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "pending",
    "03/02/2026 10:00",
    "2026-02-30T10:00:00",
    "2026-03-02",
    "2026-03-02T10:00",
    "2026-03-02T23:30-02:00",
    "2026-03-02 10:00:00.5",
    "2026-03-02T23:59:59.999999Z",
    "2026-03-07T22:00:00-05:00",
    "2026-03-01T01:00:00+0530",
    "2026-03-02T25:00:00",
    "2026-03-02x",
    "2026-3-2",
    " 2026-03-02",
    "2026-03-02T10:00:00\n",
    "1969-12-31T23:59:59.5",
    "2099-01-01T00:00:00",
]
EDGE_CASE_JSON = [
    "",
    " \t ",
    "\r",
    "{}",
    "null",
    "17",
    '"text"',
    "plain text",
    '{"claim_id": "cut',
    '{"claim_id": "c1", "billed_amount": ',
    '{"claim_id": "twice"}{"claim_id": "twice"}',
    '{"claim_id": "twice"}, {"claim_id": "twice"}',
    '{"claim_id": "trailing"} x',
    '[{"claim_id": "in a list"}]',
    "{'claim_id': 'single quotes'}",
    '{"claim_id": "bad escape \\x"}',
    '{"Claim_Id": "c1", "b": null, "é": 1}',
    '{"claim_id": 42, "patient_id": true, "provider_id": {"a": [1, 2]}, "billed_amount": 1e2}',
    '{"claim_id": "quoted", "provider_id": "p1", "billed_amount": "12.5"}',
    '{"claim_id": "quoted", "provider_id": "p1", "billed_amount": "NaN"}',
    '{"claim_id": "flag", "provider_id": "p1", "billed_amount": true}',
    ' {"claim_id": "", "extra": {"claim_id": "nested"}} ',
]
CSV_HEADER = ",".join(schemas.DAILY_BILLING.names)
EDGE_CASE_CSV = [
    "",
    "  ",
    ",,,,,,",
    CSV_HEADER,
    '"provider_id",x',
    "p1,2025-12-01,1,1.00",
    "p1,2025-12-01,1,1.00,1,1,true,",
    '"a,""b""","2025-12-02","1","1.005","-1.0000005","",TRUE',
    " p1,2025-12-01T23:00:00-05:00,+3,.5,5.,0,False",
    "p1,2025-12-01 00:00:00,1,1,-0.125,25,false",
    "p1,2025-12-01,1,1,99999999.999999,0.0000000001,true",
    "p1,2025-12-01,1,1,,-1,",
    "p1,2025-02-30,1,1,1,1,true",
    "p1,2025-12-01,1.0,1,1,1,true",
    "p1,2025-12-01, 1,1,1,1,true",
    'p1,2025-12-01,1,"1,000.00",1,1,true',
    "p1,2025-12-01,1,1,100000000,1,true",
    "p1,2025-12-01,1,1,1,NaN,true",
    "p1,2025-12-01,1,1,1,1,yes",
    "p1,bad,1,1,1,1, true",
]


def tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)

    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    def random_claim_id():
        return maybe_edge_case(
            f"c{rng.randrange(1200)}",
            EDGE_CASE_IDS + [f"c{index}" for index in range(40)],
        )

    def random_claim(edge_case_amounts):
        provider = rng.randrange(14)
        amount = rng.choice(
            [
                10.0,
                10.0,
                20.0,
                30.0,
                33.33,
                100.0,
                100.01,
                900.0,
                round(rng.uniform(1, 90), 2),
            ]
        )
        return claim(
            random_claim_id(),
            maybe_edge_case(
                amount, edge_case_amounts if provider < 6 else EDGE_CASE_AMOUNTS[:9]
            ),
            maybe_edge_case(
                (
                    datetime(2026, 2, 20) + timedelta(hours=12 * rng.randrange(40))
                ).isoformat(),
                EDGE_CASE_TIMESTAMPS,
            ),
            maybe_edge_case(f"p{provider}", EDGE_CASE_PROVIDERS),
            maybe_edge_case(
                f"m{provider // 5}-{provider * 4 + rng.randrange(8)}", [None, "", " "]
            ),
            maybe_edge_case(rng.choice(CATALOG[:3])[0], EDGE_CASE_CODES),
            rng.choice([None, "Visit", ' "two"\nlines ']),
        )

    def with_duplicates(records):
        records = records + rng.choices(records, k=len(records) // 8)
        rng.shuffle(records)
        return records

    def random_timestamp(start, days):
        return start + timedelta(hours=6 * rng.randrange(4 * days))

    def make_line_records(texts, files):
        # Line numbers have gaps, and one file name is delivered twice with different timestamps.
        file_lines = [(*rng.choice(files), text) for text in texts]
        return [
            (name, 2 * index + 1, timestamp, text)
            for index, (name, timestamp, text) in enumerate(file_lines)
        ]

    def random_csv_line():
        average = rng.choice(["", "10", "30.5", "100.125"])
        flag = rng.choice(["true", "False"])
        key = f"p{rng.randrange(16)},2025-12-0{rng.randint(1, 9)}"
        return f"{key},2,20.00,{average},{rng.choice(['', '0', '10'])},{flag}"

    def random_message(offset, value):
        received_at = random_timestamp(datetime(2026, 3, 1), 50)
        return message(
            value,
            received_at,
            rng.choice([None, b"", b"%d" % (offset // 2)]),
            offset % 3,
            offset,
        )

    claims = [
        random_claim(EDGE_CASE_AMOUNTS + [float("nan"), float("inf"), -0.0])
        for _ in range(1200)
    ]
    payloads = [
        json.dumps(random_claim(EDGE_CASE_AMOUNTS)) for _ in range(300)
    ] + EDGE_CASE_JSON
    landing_files = [
        ("a.jsonl", datetime(2026, 4, 2, 23)),
        ("b é%20+*~/..=.jsonl", datetime(2026, 4, 9)),
        ("_hidden", datetime(2026, 4, 8, 23, 59)),
        ("", datetime(2026, 4, 10)),
    ]
    export_files = [
        ("full.csv", datetime(2025, 12, 30, 6)),
        ("full.csv", datetime(2025, 12, 31, 6, 0, 0, 1)),
        ("part two.csv.gz", datetime(2025, 12, 31, 6, 0, 0, 1)),
    ]
    message_values = with_duplicates(
        [payload.encode() for payload in payloads[60:]] + [None, b"\xff\xfe{"]
    )
    return {
        "claims_submitted": with_duplicates(claims),
        "landing_lines": make_line_records(
            with_duplicates(payloads[:240] + EDGE_CASE_JSON), landing_files
        )
        + [
            ("clean.jsonl", 1, datetime(2026, 4, 3), payloads[0]),
            ("blank.jsonl", 1, datetime(2026, 4, 3), ""),
        ],
        "claim_messages": [
            random_message(offset, value) for offset, value in enumerate(message_values)
        ],
        "export_lines": make_line_records(
            with_duplicates(
                [random_csv_line() for _ in range(200)] + EDGE_CASE_CSV * 2
            ),
            export_files,
        )
        + [("late.csv", 1, datetime(2026, 1, 1), "p1,2025-12-09,1,5,5,,false")],
        "claim_corrections": [
            (
                index,
                random_claim_id(),
                rng.choice([None, 0.0, 10.0, 30.0, 900.0]),
                random_timestamp(datetime(2026, 4, 1), 5),
            )
            for index in range(300)
        ],
        "claim_audits": [
            (
                index,
                random_claim_id(),
                date(2026, 3, rng.randint(13, 16)),
                rng.choice([None, True, False]),
            )
            for index in range(400)
        ],
        "procedure_catalog": CATALOG,
    }


def write(data_dir: Path, records_by_table: dict[str, list]) -> str:
    """Write each table to ``data_dir`` as two Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(records_by_table.get(name, []), schema)
        tz_naive_fields = [
            (
                field.with_type(pa.timestamp("us"))
                if pa.types.is_timestamp(field.type)
                else field
            )
            for field in table.schema
        ]
        table, midpoint = table.cast(pa.schema(tz_naive_fields)), len(table) // 2
        (data_dir / f"{name}.parquet").mkdir()
        pq.write_table(table[:midpoint], data_dir / f"{name}.parquet" / "first.parquet")
        pq.write_table(
            table[midpoint:], data_dir / f"{name}.parquet" / "second.parquet"
        )
    return str(data_dir)
