select
    file_name,
    count(*) filter (outcome = 'loaded') as loaded_lines,
    count(*) filter (outcome = 'rejected') as rejected_lines,
    count(*) filter (outcome = 'skipped') as skipped_lines,
    min(claim_date::date) filter (outcome = 'loaded') as first_date,
    max(claim_date::date) filter (outcome = 'loaded') as last_date,
    (sum(total_billed) filter (outcome = 'loaded'))::decimal(30, 2) as total_billed
from $classified_export_lines
group by all
