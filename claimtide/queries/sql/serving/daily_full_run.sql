with dated as (
    select *
    from claims_submitted
    where claim_id in (select claim_id from $silver_claims where submitted_at is not null)
)
select *, $spike_ratio as spike_ratio
from (with claims_submitted as (from dated) from $daily_billing_by_date)
where provider_id <> ''
