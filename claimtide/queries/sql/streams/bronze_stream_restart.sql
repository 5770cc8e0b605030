with bodies as (select received_at, try(decode(msg_value)) as body from claim_messages)
select
    submitted_date,
    count(*) filter (received_at < timestamp '2026-04-08') as rows_after_run_1,
    count(*) as rows_after_run_2,
    count(*) as rows_after_run_3
from $parsed_claims
group by all
