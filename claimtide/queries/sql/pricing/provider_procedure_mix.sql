with cells as (
    select provider_id, procedure_code, count(*) as claims_count, sum(billed_amount) as billed
    from $silver_claims
    where billed_amount is not null and procedure_code <> ''
    group by all
)
select
    * exclude (billed),
    claims_count / sum(claims_count) over (partition by provider_id) as claim_share,
    billed / claims_count as mean_billed,
    (sum(billed) over code - billed) / nullif(sum(claims_count) over code - claims_count, 0) as peer_mean_billed
from cells
window code as (partition by procedure_code)
