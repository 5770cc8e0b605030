with newest as (
    select *, submitted_at as time_text
    from claims_submitted
    qualify
        row_number() over (
            partition by claim_id
            order by submitted_at desc nulls last, billed_amount desc nulls last, provider_id desc nulls last,
                patient_id desc nulls last, procedure_code desc nulls last, procedure_desc desc nulls last
        ) = 1
)
select
    claim_id,
    trim(provider_id, ' ') as provider_id,
    trim(patient_id, ' ') as patient_id,
    trim(procedure_code, ' ') as procedure_code,
    procedure_desc,
    $amount_in_cents as billed_amount,
    $parsed_time as submitted_at
from newest
where claim_id is not null and provider_id is not null and billed_amount > 0
