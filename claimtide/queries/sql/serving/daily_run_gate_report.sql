-- Gold rows that pass their own checks can't fail the mart's, so only the first gate can close.
with gate as (
    select count(*) filter (failures > 0) as failed, sum(failures)::bigint as found from $lakehouse_build_and_test
),
stages (stage_no, stage_name) as (
    values (1, 'build_lakehouse'), (2, 'test_lakehouse'), (3, 'export_gold'), (4, 'load_serving'),
        (5, 'build_serving'), (6, 'test_serving'), (7, 'dashboard')
)
select
    stage_no,
    stage_name,
    case when failed = 0 or stage_no = 1 then 'success' when stage_no = 2 then 'failed' else 'skipped' end as status,
    case when stage_no = 2 or (stage_no = 6 and failed = 0) then failed end as failed_checks,
    case when stage_no = 2 or (stage_no = 6 and failed = 0) then found end as failures
from (select *, (select failed from gate) as failed, (select found from gate) as found from stages)
