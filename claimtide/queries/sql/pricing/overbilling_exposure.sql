with providers as (
    select
        provider_id,
        count(*) as overpriced_claims,
        sum(billed_amount - max_price::varchar::decimal(20, 2))::decimal(20, 2) as excess_billed
    from $claims_over_procedure_max
    group by all
)
select
    row_number() over ranking as rank_no,
    *,
    sum(excess_billed) over ranking / nullif(sum(excess_billed) over (), 0) as cumulative_share
from providers
window ranking as (order by excess_billed desc, provider_id)
