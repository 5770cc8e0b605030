select
    count(*) as total_rows,
    count(*) - count(claim_id) as null_id_rows,
    count(distinct claim_id) as distinct_claims,
    count(distinct raw) as distinct_rows,
    total_rows / nullif(distinct_claims, 0) as duplication_factor
from claims_submitted as raw
