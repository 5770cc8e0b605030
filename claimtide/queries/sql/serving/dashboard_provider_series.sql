select
    provider_id,
    row_number() over (partition by provider_id order by claim_date, avg_billed_amount nulls last) as point_no,
    left(provider_id, 8) as series_label,
    claim_date,
    avg_billed_amount
from $fraud_signal_mart
