with recursive visits as (
    select *, count(*) over (partition by provider_id) as patients
    from (
        select * from (select distinct provider_id, patient_id from $silver_claims where patient_id <> '')
        qualify count(*) over (partition by patient_id) <= 50
    )
),
links as (
    select one.provider_id as source, other.provider_id as target
    from visits as one join visits as other using (patient_id)
    group by one.provider_id, other.provider_id
    having count(*) >= 3 and 4 * count(*) >= max(greatest(one.patients, other.patients))
),
flags as (select provider_id, bool_or(is_billing_spike) as is_flagged from $provider_daily_billing group by all),
reach (provider_id, member) as (
    select provider_id, provider_id from flags
    union
    select provider_id, target from reach join links on member = source
)
select
    provider_id,
    network_id,
    count(*) over (partition by network_id) as network_size,
    is_flagged,
    count(*) filter (is_flagged) over (partition by network_id) as flagged_in_network
from (select provider_id, min(member) as network_id from reach group by all)
join flags using (provider_id)
