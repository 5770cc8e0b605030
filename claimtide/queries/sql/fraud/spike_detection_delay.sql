with overpriced as (
    select provider_id, submitted_at::date as claim_date, billed_amount - max_price::varchar::decimal(20, 2) as excess
    from $silver_claims
    join procedure_catalog using (procedure_code)
    where billed_amount::double > max_price and submitted_at is not null
),
starts as (
    select provider_id, min(claim_date) as first_overpriced_date from overpriced group by all
),
flags as (
    select provider_id, min(claim_date) as first_flag_date
    from $daily_billing_by_date
    join starts using (provider_id)
    where is_billing_spike and claim_date >= first_overpriced_date
    group by all
)
select
    provider_id,
    first_overpriced_date,
    first_flag_date,
    (first_flag_date - first_overpriced_date)::int as delay_days,
    sum(excess)::decimal(20, 2) as excess_billed,
    coalesce(sum(excess) filter (first_flag_date is null or claim_date < first_flag_date), 0)::decimal(20, 2)
        as excess_before_flag
from overpriced
join starts using (provider_id)
left join flags using (provider_id)
group by all
