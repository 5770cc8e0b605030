with everything as $claims_with_landed,
staged as $staged_serving_rows,
viewed as (
    select 'lakehouse' as layer, provider_id, count(*) as n, sum(billed_amount) as billed
    from (with claims_submitted as (from everything) from $silver_claims)
    group by all
    union all
    select 'serving', provider_id, count(*), sum(total_billed) from staged group by all
),
built as (
    select 'lakehouse' as layer, provider_id, total_claims as n, total_billed as billed from $dim_providers
    union all
    select 'serving', provider_id, count(*), sum(total_billed) from staged where exported_at < '2026-01-01' group by all
)
select
    layer,
    provider_id,
    coalesce(viewed.n, 0) as view_count,
    coalesce(built.n, 0) as built_count,
    viewed.billed::decimal(30, 2) as view_billed,
    built.billed::decimal(30, 2) as built_billed,
    view_count <> built_count or view_billed is distinct from built_billed as is_stale
from viewed
full join built using (layer, provider_id)
