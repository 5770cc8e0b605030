with everything as $claims_with_landed
select * from (with claims_submitted as (from everything) from $provider_daily_billing)
