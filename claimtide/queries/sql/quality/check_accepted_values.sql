select 'is_billing_spike' as column_name, fields[7] as bad_value, count(*) as row_count
from $classified_export_lines
where outcome <> 'skipped' and len(fields) = 7 and lower(fields[7]) not in ('true', 'false')
group by all
union all
select 'procedure_code', procedure_code, count(*)
from claims_submitted anti join procedure_catalog using (procedure_code)
where procedure_code is not null
group by all
