with firsts as (
    select claim_id, trim(provider_id, ' ') as provider_id, $amount_in_cents as first_amount
    from claims_submitted
    where claim_id is not null and provider_id is not null and billed_amount > 0 and first_amount is not null
    qualify
        row_number() over (
            partition by claim_id order by submitted_at nulls first, billed_amount, claims_submitted.provider_id
        ) = 1
)
select
    firsts.provider_id,
    count(*) as claims,
    count(*) filter (billed_amount > first_amount) as raised,
    count(*) filter (billed_amount < first_amount) as lowered,
    count(*) filter (silver.claim_id is null) as voided,
    coalesce(sum(billed_amount - first_amount), 0)::decimal(20, 2) as net_uplift
from firsts left join $silver_claims as silver on firsts.claim_id = silver.claim_id
group by all
