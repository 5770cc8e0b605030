select
    days.* exclude (rolling_7day_avg_billed),
    providers.total_claims as provider_total_claims,
    providers.total_billed as provider_total_billed,
    providers.avg_billed_amount as provider_avg_billed,
    days.total_billed / nullif(providers.total_billed, 0) as share_of_billed
from $daily_billing_by_date as days
join $dim_providers as providers using (provider_id)
