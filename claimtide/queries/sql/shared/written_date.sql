-- Expression: the date that the text submitted_at starts with, or null.
case
    when regexp_full_match(left(submitted_at, 11), '\d{4}-\d\d-\d\d[T ]?') and submitted_at not like '0000%'
    then try_cast(left(submitted_at, 10) as date)
end
