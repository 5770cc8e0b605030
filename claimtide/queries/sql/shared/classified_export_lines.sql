-- Every export line with its fields, their typed values and its outcome.
with split as (
    select
        *,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|"[^"]*|[^,]*),', 1),
            lambda field: nullif(if(field like '"%"', replace(field[2:-2], '""', '"'), field), '')
        ) as fields,
        fields[2] as time_text
    from export_lines
),
typed as (
    select
        fields[1] as provider_id,
        $parsed_time as claim_date,
        if(regexp_full_match(fields[3], '[+-]?\d+'), try_cast(fields[3] as bigint), null) as claims_count,
        try_cast(numbers[4] as decimal(20, 2)) as total_billed,
        try_cast(numbers[5] as decimal(14, 6)) as avg_billed_amount,
        try_cast(numbers[6] as decimal(18, 10)) as rolling_7day_avg_billed,
        case lower(fields[7]) when 'true' then true when 'false' then false end as is_billing_spike,
        file_name, line_no, exported_at, line_text, fields
    from (
        select *, list_transform(fields, lambda field: if(regexp_full_match(field, '[\d.eE+-]+'), field, null)) as numbers
        from split
    )
)
select
    *,
    case
        when line_text = '' or provider_id = 'provider_id' then null
        when len(fields) <> 7 then 'field_count'
        when fields[2] is not null and claim_date is null then 'bad_claim_date'
        when fields[3] is not null and claims_count is null then 'bad_claims_count'
        when fields[4] is not null and total_billed is null then 'bad_total_billed'
        when fields[5] is not null and avg_billed_amount is null then 'bad_avg_billed_amount'
        when fields[6] is not null and rolling_7day_avg_billed is null then 'bad_rolling_7day_avg_billed'
        when fields[7] is not null and is_billing_spike is null then 'bad_is_billing_spike'
    end as reason,
    case
        when line_text = '' or provider_id = 'provider_id' then 'skipped'
        when reason is not null then 'rejected'
        else 'loaded'
    end as outcome
from typed
