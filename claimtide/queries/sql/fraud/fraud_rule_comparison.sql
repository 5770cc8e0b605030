with providers as $fraud_confusion_by_provider,
verdicts (rule_name, is_flagged, is_fraud) as (
    select 'spike', is_flagged, is_fraud from providers
    union all
    select 'procedure_mix', provider_id in (select provider_id from $procedure_mix_spikes where is_mix_spike), is_fraud
    from providers
    union all
    select 'persistent', provider_id in (select provider_id from $persistent_spike_runs), is_fraud from providers
)
select
    rule_name,
    count(*) filter (is_flagged and is_fraud) as true_positives,
    count(*) filter (is_flagged and not is_fraud) as false_positives,
    count(*) filter (not is_flagged and is_fraud) as false_negatives,
    count(*) filter (not is_flagged and not is_fraud) as true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) as precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) as recall_rate
from (select unnest(['spike', 'procedure_mix', 'persistent']) as rule_name)
left join verdicts using (rule_name)
group by rule_name
