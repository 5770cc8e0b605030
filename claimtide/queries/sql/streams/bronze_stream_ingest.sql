with bodies as (select try(decode(msg_value)) as body from claim_messages)
select * exclude (is_object) from $parsed_claims
