"""Check approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from claimtide.operators import sketches
from claimtide.queries import pricing, quality, sql
from tests.helpers import query_expected_rows, rows, run_sql


def assert_close(estimated_rows, exact_rows):
    """Assert that rows match, allowing a tolerance of 5% plus 3 in the last column. Zeros must match exactly."""
    assert [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(estimated_rows, exact_rows):
        assert abs(estimate - exact_count) <= 0.05 * exact_count + 3
        assert (estimate == 0) == (exact_count == 0)


def test_approx_distinct_claims_per_day(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        f"""select if(grouping(day) = 1, 'all', 'day'), day, count(*), count(distinct claim_id)
        from (select claim_id, ({sql.get_sql_statement("written_date")}) as day from claims_submitted)
        group by rollup (day)""",
    )
    assert_close(rows(quality.approx_duplication_by_day(spark, data_dir)), exact_rows)


def test_approx_distinct_patients_per_provider(spark, data_dir):
    columns = "provider_id, count(nullif(patient_id, '')), count(distinct nullif(patient_id, ''))"
    exact_rows = query_expected_rows(data_dir, "silver_claims", columns, "group by all")
    assert_close(rows(pricing.approx_provider_patients(spark, data_dir)), exact_rows)


def test_high_cardinality_estimate_is_independent_of_order_and_duplicates(spark):
    visits_df = spark.range(300_000, numPartitions=1).selectExpr(
        "'p' as provider_id", "hex(id) as patient_id"
    )
    input_dfs = [
        visits_df,
        visits_df.repartition(7),
        visits_df.union(visits_df).sortWithinPartitions(F.desc("patient_id")),
    ]
    (estimate,) = {
        sketches.estimate_patients_per_provider(df).first().approx_patients
        for df in input_dfs
    }
    assert abs(estimate - 300_000) < 0.03 * 300_000


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_code = defaultdict(list)
    not_null_filter = "where procedure_code is not null and billed_amount is not null"
    for code, amount in query_expected_rows(
        data_dir, "silver_claims", "procedure_code, billed_amount", not_null_filter
    ):
        amounts_by_code[code].append(amount)
    actual = rows(pricing.approx_procedure_price_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (code, len(values)) for code, values in amounts_by_code.items()
    ]
    for code, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(amounts_by_code[code], amount) + 1
            max_rank = bisect_right(amounts_by_code[code], amount)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
