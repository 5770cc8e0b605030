select * from claims_submitted
union all
select * exclude (submitted_date) from $bronze_batch_ingest
