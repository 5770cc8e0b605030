with streamed as $bronze_stream_ingest
select *
from (with claims_submitted as (from streamed) from $silver_claims)
join (select claim_id, 2 * count(*) as bronze_rows from streamed group by all) using (claim_id)
