select provider_id, total_claims, total_billed, $mean_of_amounts as avg_billed_amount, first_claim_at,
    most_recent_claim_at
from (
    select
        provider_id,
        count(distinct claim_id) as total_claims,
        count(billed_amount) as priced,
        sum(billed_amount)::decimal(20, 2) as total_billed,
        min(submitted_at) as first_claim_at,
        max(submitted_at) as most_recent_claim_at
    from $silver_claims
    group by all
)
