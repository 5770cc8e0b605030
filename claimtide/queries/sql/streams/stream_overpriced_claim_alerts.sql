select distinct claim_id, trim(provider_id, ' ') as provider_id, prices.procedure_code, billed_amount, max_price
from $bronze_stream_ingest as claims
join procedure_catalog as prices on trim(claims.procedure_code, ' ') = prices.procedure_code
where claim_id is not null and provider_id is not null and billed_amount > max_price
