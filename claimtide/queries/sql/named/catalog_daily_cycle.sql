with everything as (from $claims_with_landed union all select * exclude (submitted_date) from $bronze_stream_ingest),
runs as (
    select 1 as run_no, * from $built_objects
    union all
    select 2, * from (with claims_submitted as (from everything) from $built_objects)
),
-- The serving layer keeps what earlier runs have loaded.
kept as (
    select
        run_no,
        object_name,
        if(object_name in ('silver', 'staging'), 'view', 'table') as object_type,
        (sum(row_count) over loads)::bigint as row_count,
        (sum(total_billed) over loads)::decimal(30, 2) as total_billed,
        (sum(spike_rows) over loads)::bigint as spike_rows
    from runs
    window loads as (
        partition by object_name, if(object_name in ('serving', 'staging', 'mart'), 0, run_no) order by run_no
    )
)
select run_no, object_name, object_type, row_count, if(object_type = 'table', row_count, null) as rows_by_path,
    total_billed, spike_rows
from kept
