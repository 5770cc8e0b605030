select
    row_number() over (order by occurrence_count desc, claim_id nulls first)::int as rank_no,
    claim_id,
    occurrence_count,
    count(*) over () as duplicated_ids
from $duplicate_claim_report
qualify rank_no <= 10
