"""Check every deterministic query against its reference SQL."""

import pytest

from claimtide.queries import sql
from claimtide.queries.catalog import discover_queries
from tests.helpers import assert_same_rows, run_sql, running_queries
from tests.query_docs import assert_documented_key


@pytest.fixture(scope="module")
def answers(request, spark, data_dir):
    with running_queries(request, spark, data_dir) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name in sql.names()]
)
def test_query_matches_reference_sql(answers, data_dir, name):
    expected_columns, expected_rows = run_sql(data_dir, sql.get_sql_statement(name))
    actual_columns, actual_rows = answers[name].result()
    assert list(actual_columns) == expected_columns
    assert_same_rows(actual_rows, expected_rows)
    assert_documented_key(name, actual_columns, actual_rows)
