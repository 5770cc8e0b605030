with settings as (
    select lookback, unnest([2.0, 2.5, 3.0, 4.0, 5.0]) as threshold from (select unnest([3, 7, 14]) as lookback)
),
trailing_days as (
    select *, sum(avg_billed_amount) over before as window_sum, count(avg_billed_amount) over before as window_days
    from (select *, unnest([3, 7, 14]) as lookback from $provider_daily_billing)
    window before as (
        partition by lookback, provider_id order by claim_date nulls first
        rows between lookback preceding and 1 preceding
    )
),
spikes as (
    select lookback, threshold, provider_id, count(*) as flagged_days
    from (select *, $mean_of_days as baseline from trailing_days)
    join settings using (lookback)
    where baseline > 0 and avg_billed_amount > threshold * baseline
    group by all
),
verdicts as (
    select *, flagged_days is not null as is_flagged
    from settings
    left join (select provider_id, is_fraud, unnest([3, 7, 14]) as lookback from $fraud_confusion_by_provider)
        using (lookback)
    left join spikes using (lookback, threshold, provider_id)
)
select
    lookback,
    threshold,
    coalesce(sum(flagged_days), 0)::bigint as spike_days,
    count(*) filter (is_flagged and is_fraud) as true_positives,
    count(*) filter (is_flagged and not is_fraud) as false_positives,
    count(*) filter (not is_flagged and is_fraud) as false_negatives,
    count(*) filter (not is_flagged and not is_fraud) as true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) as precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) as recall_rate
from verdicts
group by lookback, threshold
