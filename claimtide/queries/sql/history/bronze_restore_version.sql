-- The third day's corrections are undone by version 4, so later days have a version one greater.
with days as $versioned_corrections,
last_set as (
    select * replace (version_no + (version_no > 3)::int as version_no)
    from days
    where days.version_no <> 3
    qualify row_number() over (partition by claim_id order by corrected_at desc, correction_id desc) = 1
)
select
    claims.* replace (if(last_set.version_no is null, claims.billed_amount, last_set.billed_amount) as billed_amount),
    coalesce(last_set.version_no, 0) as last_version,
    (select coalesce(max(version_no) + (max(version_no) >= 3)::int, 0) from days) as version_no
from claims_submitted as claims
left join last_set on claims.claim_id = last_set.claim_id
