with cells as (
    select * from (select columns(*)::varchar from claims_submitted)
    unpivot include nulls (cell for column_name in (columns(*)))
),
checked (column_name) as (
    values ('claim_id'), ('patient_id'), ('provider_id'), ('procedure_code'), ('procedure_desc'),
        ('billed_amount'), ('submitted_at')
)
select
    checked.column_name,
    count(cells.column_name) as rows_checked,
    rows_checked - count(cell) as failures,
    count(*) filter (trim(cell, ' ') = '') as blank_rows,
    if(failures = 0, 'pass', 'fail') as status
from checked left join cells on checked.column_name = cells.column_name
group by checked.column_name
