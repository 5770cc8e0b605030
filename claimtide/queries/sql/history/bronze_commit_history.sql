with requests as $versioned_corrections,
winners as (
    select * from requests
    qualify row_number() over (partition by claim_id, version_no order by corrected_at desc, correction_id desc) = 1
),
steps as (
    select
        version_no,
        winners.billed_amount as new_amount,
        if(row_number() over by_version = 1, claims.billed_amount, lag(winners.billed_amount) over by_version)
            as old_amount
    from (select *, row_number() over () as row_id from claims_submitted) as claims
    join winners using (claim_id)
    window by_version as (partition by row_id order by version_no)
),
effects as (
    select version_no, count(*) as hits, count(*) filter (new_amount is distinct from old_amount) as changed
    from steps
    group by all
),
commits (version_no, operation, committed_at, corrections) as (
    select 0::bigint, 'WRITE', null::timestamp, 0::bigint
    union all
    select version_no, 'UPDATE', committed_at, count(*) from requests group by all
)
select
    commits.*,
    coalesce(hits, 0) as rows_matched,
    coalesce(changed, 0) as rows_changed,
    (select count(*) from claims_submitted) as table_rows
from commits left join effects using (version_no)
order by version_no
