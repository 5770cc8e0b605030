select *, 'batch' as ingest_path from $bronze_batch_ingest
union all
select *, 'stream' from $bronze_stream_ingest
