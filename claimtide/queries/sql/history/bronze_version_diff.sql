with last_set as (
    select * from claim_corrections
    qualify row_number() over (partition by claim_id order by corrected_at desc, correction_id desc) = 1
)
select
    claim_id,
    provider_id,
    submitted_at,
    claims_submitted.billed_amount as old_billed_amount,
    last_set.billed_amount as new_billed_amount
from claims_submitted join last_set using (claim_id)
where old_billed_amount is distinct from new_billed_amount
