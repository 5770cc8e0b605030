-- Expression: the column time_text as a UTC timestamp, or null.
case
    when time_text like '0000%' or substr(time_text, 12, 2) = '24' then null
    when regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
    then try_cast(regexp_extract(time_text, '^.{10}[^Z+-]*') as timestamp)
        - to_minutes(coalesce(
            if(substr(time_text, 11) like '%-%', -1, 1) * (
                60 * try_cast(regexp_extract(substr(time_text, 11), '[+-](\d\d)', 1) as int)
                + coalesce(try_cast(regexp_extract(substr(time_text, 11), '[+-]\d\d:?(\d\d)', 1) as int), 0)
            ), 0))
end
