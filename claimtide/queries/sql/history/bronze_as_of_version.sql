with visible as (select * exclude (version_no, committed_at) from $versioned_corrections where version_no <= 2)
select * from (with claim_corrections as (from visible) from $bronze_apply_corrections)
