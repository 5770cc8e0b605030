with corrected as (select * exclude (last_version) from $bronze_apply_corrections),
earlier as $daily_billing_by_date,
later as (with claims_submitted as (from corrected) from $daily_billing_by_date)
select
    provider_id,
    claim_date,
    if(later.is_billing_spike, 'raised', 'cleared') as change_type,
    earlier.avg_billed_amount as old_avg_billed,
    later.avg_billed_amount as new_avg_billed,
    earlier.rolling_7day_avg_billed as old_baseline,
    later.rolling_7day_avg_billed as new_baseline
from earlier full join later using (provider_id, claim_date)
where (earlier.is_billing_spike is true) <> (later.is_billing_spike is true)
