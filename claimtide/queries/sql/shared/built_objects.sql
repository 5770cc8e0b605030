-- Rows, money and spikes of what one daily run makes of claims_submitted.
with clean as $silver_claims,
timed as (from claims_submitted where claim_id in (select claim_id from clean where submitted_at is not null)),
daily as (from (with claims_submitted as (from timed) from $provider_daily_billing))
select 'bronze' as object_name, count(*) as row_count, null as total_billed, null as spike_rows from claims_submitted
union all
select 'silver', count(*), sum(billed_amount), null from clean
union all
select 'providers', count(distinct provider_id), sum(billed_amount), null from clean where submitted_at is not null
union all
select name, count(provider_id), sum(total_billed), count(*) filter (is_billing_spike)
from (values ('daily'), ('serving'), ('staging'), ('mart')) as objects (name)
left join daily on name in ('daily', 'serving') or provider_id <> ''
group by name
