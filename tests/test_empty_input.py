"""Tests that every query handles empty input without errors."""

import pytest

from claimtide.queries.catalog import discover_queries
from tests.helpers import running_queries
from tests.query_docs import ENTRIES, assert_documented_columns

# These queries summarise the whole input, so they return rows even when it is empty.
EXPECTED_ROW_COUNTS = {
    "approx_duplication_by_day": 1,
    "audit_rule_agreement": 4,
    "bronze_commit_history": 1,
    "bronze_correction_walkthrough": 2,
    "bronze_duplication_factor": 1,
    "catalog_daily_cycle": 14,
    "check_not_null": 7,
    "check_source_freshness": 6,
    "daily_run_gate_report": 7,
    "file_skipping_profile": 9,
    "fraud_rule_comparison": 3,
    "fraud_rule_evaluation": 1,
    "lakehouse_build_and_test": 7,
    "serving_build_and_test": 4,
    "spike_threshold_sweep": 15,
    "tier_reconciliation": 4,
}


@pytest.fixture(scope="module")
def answers(request, spark, empty_dir):
    with running_queries(request, spark, empty_dir) as futures:
        yield futures


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(answers, name):
    columns, result_rows = answers[name].result()
    assert len(result_rows) == EXPECTED_ROW_COUNTS.get(name, 0)
    assert_documented_columns(name, columns)


def test_documented_queries_match_catalog():
    assert set(ENTRIES) == set(discover_queries())
