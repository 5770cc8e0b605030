select 'not_negative' as rule_name, claim_id, provider_id, billed_amount
from claims_submitted
where billed_amount < 0
union all
select 'positive', claim_id, provider_id, billed_amount
from claims_submitted
where billed_amount <= 0 and claim_id is not null and provider_id is not null
