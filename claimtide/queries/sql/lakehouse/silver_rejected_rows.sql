with ranked as (
    select *, row_number() over claim as place, raw is not distinct from first_value(raw) over claim as is_chosen
    from claims_submitted as raw
    window
        claim as (
            partition by claim_id
            order by submitted_at desc nulls last, billed_amount desc nulls last, provider_id desc nulls last,
                patient_id desc nulls last, procedure_code desc nulls last, procedure_desc desc nulls last
        )
)
select
    * exclude (place, is_chosen),
    case
        when claim_id is null then 'null_claim_id'
        when place > 1 then if(is_chosen, 'repeat', 'superseded')
        when provider_id is null then 'null_provider_id'
        when (billed_amount > 0) is not true then 'bad_amount'
    end as reason
from ranked
where reason is not null
