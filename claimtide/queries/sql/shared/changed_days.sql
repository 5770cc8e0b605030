-- The provider-days that differ between the tables at_start and at_end.
select changed.*, if(at_start.provider_id is null, 'insert', 'update') as change_type
from (from at_end except from at_start) as changed
left join at_start
    on changed.provider_id = at_start.provider_id and changed.claim_date is not distinct from at_start.claim_date
union all
select *, 'delete'
from at_start
anti join at_end
    on at_end.provider_id = at_start.provider_id and at_end.claim_date is not distinct from at_start.claim_date
