with lines as (
    select *, case when json_type(try_cast(line_text as json)) = 'OBJECT' then line_text::json end as claim
    from landing_lines
),
offences as (
    select file_name, count(distinct line_no) as lines, string_agg(distinct key, ',' order by key) as names
    from lines, json_each(claim)
    where case
        when key = 'billed_amount' then type not in ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        when key in ('claim_id', 'patient_id', 'provider_id', 'procedure_code', 'procedure_desc', 'submitted_at')
        then type not in ('NULL', 'VARCHAR')
        else true
    end
    group by all
),
files as (
    select file_name, count(*) filter (not regexp_full_match(line_text, '[ \t]*')) as line_count
    from lines
    group by all
)
select
    file_name,
    line_count,
    coalesce(lines, 0) as offending_lines,
    coalesce(names, '') as offending_fields,
    lines is null as accepted,
    if(lines is null, line_count, 0) as rows_appended
from files left join offences using (file_name)
