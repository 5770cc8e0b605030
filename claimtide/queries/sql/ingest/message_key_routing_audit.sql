with split as (select msg_key from claim_messages group by all having count(distinct partition_no) > 1)
select
    partition_no,
    count(*) as message_count,
    min(msg_offset) as first_offset,
    max(msg_offset) as last_offset,
    count(*) - count(msg_key) as null_keys,
    count(distinct msg_key) as distinct_keys,
    count(distinct msg_key) filter (msg_key in (select msg_key from split)) as split_keys
from claim_messages
group by all
