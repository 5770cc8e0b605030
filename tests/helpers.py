"""Helpers for building test inputs and comparing results."""

import itertools
import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from claimtide import schemas
from claimtide.queries import sql
from claimtide.queries.catalog import discover_queries


def claim(
    claim_id="c1",
    amount=100.0,
    at="2026-01-01T10:00:00",
    provider="p1",
    patient="m1",
    code="AA100",
    desc="Visit",
):
    """Build a raw claim row."""
    return dict(
        zip(schemas.CLAIM.names, (claim_id, patient, provider, code, desc, amount, at))
    )


def message(value, received_at=datetime(2026, 4, 1), key=None, partition=0, offset=0):
    """Build a topic message. A dict value is serialized as JSON."""
    value = json.dumps(value).encode() if isinstance(value, dict) else value
    return dict(
        zip(schemas.MESSAGE.names, (key, value, partition, offset, received_at))
    )


def make_arrow_table(records, schema):
    """Build an Arrow table from dicts or tuples. Naive timestamps are treated as UTC."""
    dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def make_df(spark, records, schema=schemas.CLAIM) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps converted to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(records) -> list[tuple]:
    def normalize(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    def sort_key(value):
        return (value is not None, isinstance(value, str), value)

    return sorted(
        (tuple(map(normalize, record)) for record in records),
        key=lambda record: tuple(map(sort_key, record)),
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, allowing a small relative tolerance for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == tuple(approx_values)


def run_sql(data_dir: str, text: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a data directory and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as from read_parquet('{files}')"
            )
        result = connection.sql(text)
        return list(result.columns), sort_rows(result.fetchall())


def query_expected_rows(
    data_dir: str, query_name: str, columns: str = "*", extra_clauses: str = ""
) -> list[tuple]:
    """Select the expected rows from one of the library's SQL statements."""
    return run_sql(
        data_dir,
        f"select {columns} from ({sql.get_sql_statement(query_name)}) {extra_clauses}",
    )[1]


@contextmanager
def running_queries(request, spark, data_dir: str):
    """Submit the queries given by the ``name`` parameter of a module's selected tests, and yield futures by name.

    Each future resolves to the result's column types and rows. On small data, query planning dominates the runtime,
    so running the queries concurrently saves most of the time.
    """

    def run_query(name):
        result_df = discover_queries()[name](spark, data_dir)
        return dict(result_df.dtypes), rows(result_df)

    selected_tests = [
        test
        for test in request.session.items
        if test.module is request.module and "name" in test.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(run_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


def money(text) -> Decimal:
    return Decimal(str(text))


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(
    monkeypatch,
    owner,
    method: str,
    *,
    call: int = 1,
    after: bool = False,
    when=lambda *_: True,
):
    """Patch a method to raise :class:`Stop` just before, or just ``after``, the n-th call that matches ``when``."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        should_fail = when(*args) and next(call_counter) == call
        result = original(*args, **kwargs) if after or not should_fail else None
        if should_fail:
            raise Stop
        return result

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        yield
