select * replace (claim_date::date as claim_date) from $provider_daily_billing
