with spikes as (select provider_id, count(*) as found from $provider_daily_billing where is_billing_spike group by all),
mix_spikes as (select provider_id, count(*) as found from $procedure_mix_spikes where is_mix_spike group by all),
runs as (select provider_id, count(*) as found from $persistent_spike_runs group by all),
overpriced as (select provider_id, count(*) as found from $claims_over_procedure_max group by all),
repeats as (select provider_id, count(*) as found from $repeat_billing_claims group by all)
select
    provider_id,
    total_claims,
    total_billed,
    coalesce(spikes.found, 0) as spike_days,
    coalesce(mix_spikes.found, 0) as mix_spike_days,
    coalesce(runs.found, 0) as spike_runs,
    coalesce(overpriced.found, 0) as overpriced_claims,
    coalesce(repeats.found, 0) as repeat_claims,
    list_count([spikes.found, mix_spikes.found, runs.found, overpriced.found, repeats.found])::int as signals
from $dim_providers
left join spikes using (provider_id)
left join mix_spikes using (provider_id)
left join runs using (provider_id)
left join overpriced using (provider_id)
left join repeats using (provider_id)
