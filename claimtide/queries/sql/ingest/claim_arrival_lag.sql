with bodies as (select received_at, try(decode(msg_value)) as body from claim_messages),
first_arrivals as (
    select received_at, claim_time
    from (select *, submitted_at as time_text, $parsed_time as claim_time from $parsed_claims)
    where claim_id is not null and claim_time is not null
    qualify row_number() over (partition by claim_id order by received_at, claim_time) = 1
)
select
    (received_at::date - claim_time::date)::int as lag_days,
    count(*) as claims,
    sum(claims) over (order by lag_days) / sum(claims) over () as cumulative_share
from first_arrivals
group by lag_days
