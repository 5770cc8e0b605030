with everything as (
    select * from claims_submitted union all select * exclude (submitted_date) from $bronze_stream_ingest
)
select * from (with claims_submitted as (from everything) from $silver_claims)
