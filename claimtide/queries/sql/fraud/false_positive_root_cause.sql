with alarms as (
    select * from $daily_billing_by_date anti join $fraud_truth_providers using (provider_id) where is_billing_spike
),
tops as (
    select *, count(billed_amount) over (partition by provider_id, claim_date) - 1 as other_claims
    from $spike_day_claims
    qualify row_number() over (partition by provider_id, claim_date order by billed_amount desc nulls last, claim_id) = 1
)
select
    provider_id,
    claim_date,
    claims_count,
    claim_id,
    procedure_code,
    tops.procedure_desc,
    billed_amount,
    billed_amount <= max_price as within_price,
    total_billed - billed_amount <= 3 * other_claims::hugeint * rolling_7day_avg_billed as sole_cause
from alarms
join tops using (provider_id, claim_date)
left join procedure_catalog using (procedure_code)
