select
    claim_id,
    lag(claim_id) over service as previous_claim_id,
    provider_id,
    patient_id,
    procedure_code,
    billed_amount,
    (epoch_us(submitted_at) - epoch_us(lag(submitted_at) over service)) // 1000000 as gap_seconds
from $silver_claims
where submitted_at is not null and provider_id <> '' and patient_id <> '' and procedure_code <> ''
window service as (partition by provider_id, patient_id, procedure_code order by submitted_at, claim_id)
qualify submitted_at <= lag(submitted_at) over service + interval 24 hours
