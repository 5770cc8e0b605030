select
    provider_id,
    claim_date,
    count(*) as occurrence_count,
    count(distinct file_name) as file_count,
    count(distinct (claims_count, total_billed, avg_billed_amount, rolling_7day_avg_billed, is_billing_spike))
        as distinct_versions
from $staged_serving_rows
group by all
having count(*) > 1
