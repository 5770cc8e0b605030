select
    trim(provider_id, ' ') as provider_id,
    count(*) as implausible_rows,
    count(distinct claim_id) as implausible_claims,
    max(billed_amount) as max_billed_amount
from claims_submitted
where provider_id is not null and billed_amount > 1500 and not isnan(billed_amount)
group by all
