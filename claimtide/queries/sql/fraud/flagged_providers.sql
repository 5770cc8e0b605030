select
    provider_id,
    count(claim_date) as active_days,
    count(*) filter (is_billing_spike) as spike_days,
    min(claim_date) filter (is_billing_spike) as first_spike_date,
    max(claim_date) filter (is_billing_spike) as last_spike_date,
    (sum(total_billed) filter (is_billing_spike))::decimal(20, 2) as spike_billed,
    max($spike_ratio) filter (is_billing_spike) as max_spike_ratio
from $daily_billing_by_date
group by all
having spike_days > 0
