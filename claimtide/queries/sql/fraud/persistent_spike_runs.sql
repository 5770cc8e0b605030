with spikes as (
    select *, (claim_date - lag(claim_date) over provider = 1) is not true as starts_run
    from $daily_billing_by_date
    where is_billing_spike
    window provider as (partition by provider_id order by claim_date)
)
select
    provider_id,
    min(claim_date) as start_date,
    max(claim_date) as end_date,
    count(*) as run_days,
    sum(claims_count)::bigint as claims_count,
    sum(total_billed)::decimal(20, 2) as total_billed
from (select *, count(*) filter (starts_run) over (partition by provider_id order by claim_date) as run from spikes)
group by provider_id, run
having count(*) >= 2
