with mart as $fraud_signal_mart,
results (column_name, check_name, rows_checked, failures) as (
    select 'provider_id', 'not_null', count(*), count(*) - count(provider_id) from mart
    union all
    select 'claim_date', 'not_null', count(*), count(*) - count(claim_date) from mart
    union all
    select 'is_billing_spike', 'accepted_values', count(*),
        count(distinct is_billing_spike) filter (is_billing_spike not in (true, false))
    from mart
    union all
    select 'spike_ratio', 'accepted_range', count(spike_ratio), count(*) filter (spike_ratio < 0) from mart
)
select *, if(failures = 0, 'pass', 'fail') as status from results
