select * replace (nullif(provider_id, '') as provider_id) from $provider_daily_billing
