"""Register the lake's tables and staging views for use in Spark SQL."""

from claimtide import schemas
from claimtide.functions.times import SECONDS_PER_DAY, parse_time_sql
from claimtide.operators.serving import stage_serving_rows
from claimtide.operators.silver import BILLING_COLUMNS, PRECEDENCE, clean_claims
from claimtide.sources.catalog_tables import ensure_database_location
from claimtide.sources.lake import BRONZE, Lake

SILVER_VIEW = "silver_claims"
STAGING_VIEW = "staged_daily_billing"

# The catalog stores views as SQL text, so these duplicate the logic of ``clean_claims`` and ``stage_serving_rows``.
# Billing columns are aggregated separately so queries that only need them avoid shuffling the tie-breaker columns.
_CLEAN_CLAIMS_SQL = """
    select
        claim_id,
        trim(billing.provider_id) as provider_id,
        trim(newest.patient_id) as patient_id,
        trim(newest.procedure_code) as procedure_code,
        newest.procedure_desc as procedure_desc,
        try_cast(billing.billed_amount as {amount}) as billed_amount,
        {time} as submitted_at
    from (
        select claim_id, max(struct({billing})) as billing, max(struct({precedence})) as newest
        from {table}
        group by claim_id
    )
    where claim_id is not null and billing.provider_id is not null and billing.billed_amount > 0
"""
_STAGED_ROWS_SQL = """
    select provider_id, date_from_unix_date(int(floor(unix_seconds(claim_date) / {day}))) as claim_date, {figures}
    from {table}
    where provider_id is not null and claim_date is not null
"""


def create_persistent_views(lake: Lake) -> None:
    """Create the silver and staging views for a catalog-backed lake. They are not materialized, so never go stale."""
    if not lake.database:
        return
    template_params = {
        "amount": schemas.AMOUNT.simpleString(),
        "time": parse_time_sql("billing.submitted_at"),
        "billing": ", ".join(PRECEDENCE[: len(BILLING_COLUMNS)]),
        "precedence": ", ".join(PRECEDENCE),
        "day": SECONDS_PER_DAY,
        "figures": ", ".join(schemas.DAILY_METRICS.names),
    }
    views = {
        SILVER_VIEW: (_CLEAN_CLAIMS_SQL, lake.bronze.table),
        STAGING_VIEW: (_STAGED_ROWS_SQL, lake.serving),
    }
    for view_name, (sql_template, table) in views.items():
        qualified_name = lake.catalog_name(view_name)
        if not lake.spark.catalog.tableExists(qualified_name):
            table.create()
            ensure_database_location(lake.spark, qualified_name.rpartition(".")[0])
            lake.spark.sql(
                f"create view {qualified_name} as {sql_template.format(table=table.name, **template_params)}"
            )


def register_views(lake: Lake) -> list[str]:
    """Register each table's current snapshot and both staging views as temporary views, and return their names."""
    views = {name: table.read() for name, table in lake.tables().items()} | {
        BRONZE: lake.bronze.read(),
        SILVER_VIEW: clean_claims(lake.bronze.read()),
        STAGING_VIEW: stage_serving_rows(lake.serving.read()),
        "streamed_claims": lake.streamed.read(),
        "exported_daily_billing": lake.export.read(),
        "merged_silver_claims": lake.merged_silver.read().select(schemas.SILVER.names),
        "merged_daily_billing": lake.merged_daily.read(),
        "streamed_daily_billing": lake.streamed_daily.read(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
