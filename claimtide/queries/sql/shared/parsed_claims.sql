-- Bronze rows from the column body of a relation named bodies.
select *, $written_date as submitted_date
from (
    select
        * exclude (body, claim),
        claim is not null as is_object,
        claim ->> 'claim_id' as claim_id,
        claim ->> 'patient_id' as patient_id,
        claim ->> 'provider_id' as provider_id,
        claim ->> 'procedure_code' as procedure_code,
        claim ->> 'procedure_desc' as procedure_desc,
        case
            when json_type(claim, 'billed_amount') in ('BIGINT', 'UBIGINT', 'DOUBLE')
            then (claim ->> 'billed_amount')::double
        end as billed_amount,
        claim ->> 'submitted_at' as submitted_at
    from (
        select *, case when json_type(try_cast(body as json)) = 'OBJECT' then body::json end as claim
        from bodies
    )
)
