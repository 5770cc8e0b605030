select
    provider_id,
    has_spike is true as is_flagged,
    implausible_rows is not null as is_fraud,
    if(is_flagged = is_fraud, 'T', 'F') || if(is_flagged, 'P', 'N') as outcome
from (select provider_id, bool_or(is_billing_spike) as has_spike from $provider_daily_billing group by all)
full join $fraud_truth_providers using (provider_id)
