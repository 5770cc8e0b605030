with verdicts as (
    select claim_id, is_inflated
    from claim_audits
    where is_inflated is not null
    qualify row_number() over (partition by claim_id order by audited_on desc, audit_id desc) = 1
),
audited as (
    select
        is_inflated,
        claim_id in (select claim_id from $spike_day_claims) as spike_day,
        claim_id in (select claim_id from $claims_over_procedure_max) as over_price
    from $silver_claims join verdicts using (claim_id)
),
picks (rule_name, is_picked, is_inflated) as (
    select
        unnest(['spike_day', 'over_price', 'either', 'both']),
        unnest([spike_day, over_price, spike_day or over_price, spike_day and over_price]),
        is_inflated
    from audited
)
select
    rule_name,
    count(*) filter (is_picked and is_inflated) as true_positives,
    count(*) filter (is_picked and not is_inflated) as false_positives,
    count(*) filter (not is_picked and is_inflated) as false_negatives,
    count(*) filter (not is_picked and not is_inflated) as true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) as precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) as recall_rate
from (select unnest(['spike_day', 'over_price', 'either', 'both']) as rule_name)
left join picks using (rule_name)
group by rule_name
