with versions as (
    select
        provider_id,
        claim_date,
        exported_at,
        total_billed,
        is_billing_spike,
        row(claims_count, total_billed, avg_billed_amount, rolling_7day_avg_billed, is_billing_spike)::varchar
            as figures
    from $staged_serving_rows
    qualify
        row_number() over (partition by provider_id, claim_date, exported_at order by file_name desc, line_no desc) = 1
),
redeliveries as (
    select later.claim_date, later.exported_at, max(earlier.exported_at) as earlier_at
    from (select distinct claim_date, exported_at from versions) as later
    join (select distinct claim_date, exported_at from versions) as earlier
        on earlier.claim_date = later.claim_date and earlier.exported_at < later.exported_at
    group by all
),
old_rows as (
    select versions.* replace (redeliveries.exported_at as exported_at)
    from redeliveries
    join versions on versions.claim_date = redeliveries.claim_date and versions.exported_at = earlier_at
),
new_rows as (select * from versions semi join redeliveries using (claim_date, exported_at))
select
    provider_id,
    claim_date,
    exported_at,
    case when old_rows.figures is null then 'added' when new_rows.figures is null then 'withdrawn' else 'restated' end
        as change_type,
    old_rows.total_billed as old_total_billed,
    new_rows.total_billed as new_total_billed,
    old_rows.is_billing_spike as old_flag,
    new_rows.is_billing_spike as new_flag
from old_rows full join new_rows using (provider_id, claim_date, exported_at)
where old_rows.figures is distinct from new_rows.figures
