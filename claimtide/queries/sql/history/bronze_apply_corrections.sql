with last_set as (
    select * from $versioned_corrections
    qualify row_number() over (partition by claim_id order by corrected_at desc, correction_id desc) = 1
)
select
    claims.* replace (if(version_no is null, claims.billed_amount, last_set.billed_amount) as billed_amount),
    coalesce(version_no, 0) as last_version
from claims_submitted as claims
left join last_set on claims.claim_id = last_set.claim_id
