with visible as (select * from $versioned_corrections where committed_at <= timestamp '2026-04-04 12:00:00')
select * exclude (last_version), (select coalesce(max(version_no), 0) from visible) as version_no
from (
    with claim_corrections as (select * exclude (version_no, committed_at) from visible)
    from $bronze_apply_corrections
)
