select
    claim_id,
    provider_id,
    procedure_code,
    billed_amount,
    max_price,
    case when max_price > 0 then billed_amount / max_price end as price_multiple
from $silver_claims join procedure_catalog using (procedure_code)
where billed_amount > max_price
