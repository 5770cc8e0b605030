with providers as $dim_providers,
daily as $provider_daily_billing,
results (model_name, column_name, check_name, failures) as (
    select 'dim_providers', 'provider_id', 'unique', count(provider_id)
    from (select provider_id from providers group by all having count(*) > 1)
    union all
    select 'dim_providers', 'provider_id', 'not_null', count(*) from providers where provider_id is null
    union all
    select 'dim_providers', 'total_billed', 'accepted_range', count(*) from providers where total_billed < 0
    union all
    select 'provider_daily_billing', 'provider_id', 'not_null', count(*) from daily where provider_id is null
    union all
    select 'provider_daily_billing', 'provider_id', 'relationships', count(provider_id)
    from daily anti join providers using (provider_id)
    union all
    select 'provider_daily_billing', 'claim_date', 'not_null', count(*) from daily where claim_date is null
    union all
    select 'provider_daily_billing', 'is_billing_spike', 'accepted_values', count(distinct is_billing_spike)
    from daily where is_billing_spike not in (true, false)
)
select *, if(failures = 0, 'pass', 'fail') as status from results
