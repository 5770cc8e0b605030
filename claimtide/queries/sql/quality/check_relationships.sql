select 'serving_provider' as relation_name, provider_id as orphan_key, count(*) as child_rows
from $serving_csv_load anti join $dim_providers using (provider_id)
where provider_id is not null
group by all
union all
select 'correction_claim', claim_id, count(*)
from claim_corrections anti join claims_submitted using (claim_id)
where claim_id is not null
group by all
