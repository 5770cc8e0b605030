-- Every pair of streamed claims of which one bills the other's service again within a day.
with timed as (select *, submitted_at as time_text from $bronze_stream_ingest),
kept as (
    select claim_id, trim(provider_id, ' ') as provider_id, trim(patient_id, ' ') as patient_id,
        trim(procedure_code, ' ') as procedure_code, $parsed_time as claimed_at
    from timed
    where billed_amount > 0
)
select distinct later.claim_id, provider_id, patient_id, procedure_code, earlier.claim_id as previous_claim_id
from kept as later
join kept as earlier using (provider_id, patient_id, procedure_code)
where '' not in (provider_id, patient_id, procedure_code)
    and later.claim_id <> earlier.claim_id
    and later.claimed_at between earlier.claimed_at and earlier.claimed_at + interval 24 hours
    and (later.claimed_at > earlier.claimed_at or later.claim_id > earlier.claim_id)
