with batch as (
    select claim_id, count(*) as held, list_sort(list(distinct claims)) as versions
    from $bronze_batch_ingest as claims
    group by all
),
stream as (
    select claim_id, count(*) as held, list_sort(list(distinct claims)) as versions
    from $bronze_stream_ingest as claims
    group by all
)
select
    claim_id,
    coalesce(batch.held, 0) as batch_rows,
    coalesce(stream.held, 0) as stream_rows,
    case
        when stream.held is null then 'batch_only'
        when batch.held is null then 'stream_only'
        when batch.versions is not distinct from stream.versions then 'same'
        else 'different'
    end as status
from batch full join stream using (claim_id)
where claim_id is not null
