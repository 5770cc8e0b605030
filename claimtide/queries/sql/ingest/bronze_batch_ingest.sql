with bodies as (select line_text as body from landing_lines where not regexp_full_match(line_text, '[ \t]*'))
select * exclude (is_object) from $parsed_claims
