select provider_id, claim_date, spike_ratio from $fraud_signal_mart where is_billing_spike order by claim_date
