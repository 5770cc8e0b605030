with everything as $claims_with_landed,
at_start as $silver_claims,
at_end as (with claims_submitted as (from everything) from $silver_claims)
select *, if(claim_id in (select claim_id from at_start), 'update', 'insert') as change_type
from (from at_end except from at_start)
union all
select *, 'delete' from at_start anti join at_end using (claim_id)
