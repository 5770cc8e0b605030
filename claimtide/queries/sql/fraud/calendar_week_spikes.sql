with trailing_days as (
    select *, sum(avg_billed_amount) over week as window_sum, count(avg_billed_amount) over week as window_days
    from $daily_billing_by_date
    where claim_date is not null
    window week as (
        partition by provider_id order by claim_date
        range between interval 7 days preceding and interval 1 day preceding
    )
)
select
    provider_id,
    claim_date,
    avg_billed_amount,
    is_billing_spike,
    window_days,
    $mean_of_days::decimal(18, 10) as calendar_baseline,
    (calendar_baseline > 0 and avg_billed_amount > 3 * calendar_baseline::decimal(24, 10)) is true as is_calendar_spike
from trailing_days
