with days as (
    select
        provider_id,
        submitted_at::date::timestamp as claim_date,
        count(*) as claims_count,
        sum(billed_amount)::decimal(20, 2) as total_billed,
        count(billed_amount) as priced
    from $silver_claims
    group by all
),
trailing_days as (
    select
        *,
        sum(avg_billed_amount) over before as window_sum,
        count(avg_billed_amount) over before as window_days
    from (select * exclude (priced), $mean_of_amounts as avg_billed_amount from days)
    window before as (partition by provider_id order by claim_date nulls first rows between 7 preceding and 1 preceding)
)
select
    * exclude (window_sum, window_days),
    $mean_of_days::decimal(18, 10) as rolling_7day_avg_billed,
    (rolling_7day_avg_billed > 0 and avg_billed_amount > 3 * rolling_7day_avg_billed::decimal(24, 10)) is true
        as is_billing_spike
from trailing_days
