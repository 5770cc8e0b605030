with sources (source_name, newest_at, warn_hours, error_hours, check_dates) as (
    select 'bronze', max($parsed_time), 24, 48, ['2026-04-01', '2026-04-02', '2026-04-03']
    from (select submitted_at as time_text from claims_submitted)
    union all
    select 'serving', max(claim_date), 48, 96, ['2026-01-01', '2026-01-03', '2026-01-05']
    from $serving_csv_load
)
select
    source_name,
    check_date::timestamp + interval 6 hours as checked_at,
    newest_at,
    (epoch_us(checked_at) - epoch_us(newest_at)) / 3600e6 as age_hours,
    case
        when age_hours is null or age_hours > error_hours then 'error'
        when age_hours > warn_hours then 'warn'
        else 'pass'
    end as status
from (select *, unnest(check_dates) as check_date from sources)
