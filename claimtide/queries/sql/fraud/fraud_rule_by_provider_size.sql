with volumes as (
    select provider_id, sum(claims_count) as claims, count(*) as days from $provider_daily_billing group by all
)
select
    case
        when claims >= 100 * days then 100
        when claims >= 20 * days then 20
        when claims >= 5 * days then 5
        when claims >= 2 * days then 2
        when claims >= days then 1
        else 0
    end as claims_per_day_from,
    count(*) filter (outcome = 'TP') as true_positives,
    count(*) filter (outcome = 'FP') as false_positives,
    count(*) filter (outcome = 'FN') as false_negatives,
    count(*) filter (outcome = 'TN') as true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) as precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) as recall_rate
from $fraud_confusion_by_provider left join volumes using (provider_id)
group by claims_per_day_from
