with claims_submitted as $bronze_stream_ingest
select * from $provider_daily_billing
