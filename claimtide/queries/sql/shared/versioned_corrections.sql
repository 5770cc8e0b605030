-- Each correction with the number and the time of the commit that it belongs to.
select
    *,
    dense_rank() over (order by corrected_at::date) as version_no,
    max(corrected_at) over (partition by corrected_at::date) as committed_at
from claim_corrections
