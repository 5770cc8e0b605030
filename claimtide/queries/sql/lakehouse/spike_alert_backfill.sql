-- Each run is computed on its own, as a separate set of claims and providers whose ids start with the run's number.
with runs as (
    select 0 as run, null::date as day
    union all
    select row_number() over (order by day), day from (select distinct landed_at::date as day from landing_lines)
),
bodies as (select line_text as body, landed_at::date as landed_on from landing_lines),
arrived as (from claims_submitted union all by name select * exclude (is_object, submitted_date) from $parsed_claims),
seen as (
    select
        arrived.* exclude (landed_on) replace (
            printf('%06d', run) || claim_id as claim_id, printf('%06d', run) || provider_id as provider_id
        )
    from arrived
    join runs on landed_on is null or landed_on <= day
    qualify
        row_number() over (
            partition by run, arrived.claim_id
            order by submitted_at desc nulls last, billed_amount desc nulls last, arrived.provider_id desc nulls last
        ) = 1
),
trimmed as (select * replace (provider_id[:6] || trim(provider_id[7:], ' ') as provider_id) from seen),
flagged as (
    select * replace (provider_id[7:] as provider_id, claim_date::date as claim_date), provider_id[:6]::bigint as run
    from (with claims_submitted as (from trimmed) from $provider_daily_billing)
    where is_billing_spike
)
select
    provider_id,
    claim_date,
    min(run) as first_run,
    max(run) as last_run,
    count(*) as flagged_runs,
    first(day order by run) as first_flagged_on,
    first(avg_billed_amount order by run) as first_avg_billed,
    first(rolling_7day_avg_billed order by run) as first_baseline,
    max(run) = (select max(run) from runs) as is_standing
from flagged
join runs using (run)
group by provider_id, claim_date
