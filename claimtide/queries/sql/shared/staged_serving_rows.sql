select * replace (claim_date::date as claim_date)
from $serving_csv_load
where provider_id is not null and claim_date is not null
