select claims.*, days.claim_date
from $silver_claims as claims
join $daily_billing_by_date as days
    on claims.provider_id = days.provider_id and claims.submitted_at::date = days.claim_date
where is_billing_spike
