with counts as (
    select submitted_date, count(*) as row_count
    from (select $written_date as submitted_date from claims_submitted)
    where submitted_date is not null
    group by submitted_date
),
-- Every date with rows, and with a count of 0 the three same weekdays after it.
dates as (
    select submitted_date, sum(row_count)::bigint as row_count
    from (
        select submitted_date, row_count from counts
        union all select submitted_date + 7, 0 from counts
        union all select submitted_date + 14, 0 from counts
        union all select submitted_date + 21, 0 from counts
    )
    group by submitted_date
),
compared as (
    select
        *,
        list_sort([
            lag(row_count, 1, 0) over weekdays, lag(row_count, 2, 0) over weekdays, lag(row_count, 3, 0) over weekdays
        ])[2] as usual_rows,
        max(if(row_count >= 20, submitted_date, null)) over () as last_busy_date
    from dates
    window weekdays as (partition by dayofweek(submitted_date) order by submitted_date)
)
select
    * exclude (last_busy_date),
    case
        when usual_rows < 20 then 'unknown'
        when row_count * 2 < usual_rows then 'low'
        when row_count > usual_rows * 2 then 'high'
        else 'pass'
    end as status
from compared
where row_count > 0 or (usual_rows >= 20 and submitted_date < last_busy_date)
