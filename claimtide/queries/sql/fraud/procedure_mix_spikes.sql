with days as (
    select
        provider_id,
        submitted_at::date as claim_date,
        sum(billed_amount)::decimal(20, 2) as total_billed,
        sum(round((min_price::decimal(24, 8) + max_price::decimal(24, 8)) * 0.5, 2))::decimal(20, 2) as expected_billed
    from $silver_claims join procedure_catalog using (procedure_code)
    where submitted_at is not null and billed_amount is not null
    group by all
),
indexed as (
    select
        *,
        case when expected_billed > 0 then (
            (
                ((total_billed * 100)::hugeint * 2000000 + (expected_billed * 100)::hugeint)
                // (2 * (expected_billed * 100)::hugeint)
            )::decimal(24, 0) * 0.000001
        )::decimal(18, 6) end as price_index
    from days
),
trailing_days as (
    select *, sum(price_index) over before as window_sum, count(price_index) over before as window_days
    from indexed
    window before as (partition by provider_id order by claim_date rows between 7 preceding and 1 preceding)
)
select
    * exclude (window_sum, window_days),
    $mean_of_days::decimal(22, 10) as baseline_index,
    (baseline_index > 0 and price_index > 3 * baseline_index) is true as is_mix_spike
from trailing_days
