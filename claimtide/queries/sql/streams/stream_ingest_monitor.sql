with bodies as (select received_at, try(decode(msg_value)) as body from claim_messages)
select
    date_trunc('hour', received_at) as hour_start,
    count(*) as message_count,
    count(*) filter (not is_object) as malformed_count,
    count(*) filter (is_object and claim_time is null) as undated_count,
    count(*) filter (received_at > claim_time + interval 24 hours) as late_count,
    count(*) filter (received_at < claim_time - interval 24 hours) as future_count
from (select *, submitted_at as time_text, $parsed_time as claim_time from $parsed_claims)
group by all
