select
    'bronze' as tier,
    count(*) as row_count,
    count(distinct claim_id) as claim_count,
    count(distinct provider_id) as provider_count,
    null::decimal(30, 2) as total_billed
from claims_submitted
union all
select 'silver', count(*), count(distinct claim_id), count(distinct provider_id), sum(billed_amount)::decimal(30, 2)
from $silver_claims
union all
select 'providers', count(*), coalesce(sum(total_claims), 0)::bigint, count(distinct provider_id),
    sum(total_billed)::decimal(30, 2)
from $dim_providers
union all
select 'daily', count(*), coalesce(sum(claims_count), 0)::bigint, count(distinct provider_id),
    sum(total_billed)::decimal(30, 2)
from $provider_daily_billing
