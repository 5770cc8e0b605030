select *, $written_date as submitted_date
from claims_submitted
where submitted_date between date '2026-03-01' and date '2026-03-07'
