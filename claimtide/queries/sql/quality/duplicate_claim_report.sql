select claim_id, count(*) as occurrence_count, count(distinct raw) as distinct_rows
from claims_submitted as raw
group by all
having count(*) > 1
