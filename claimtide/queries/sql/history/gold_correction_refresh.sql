with corrected as (select * exclude (last_version) from $bronze_apply_corrections),
at_start as $provider_daily_billing,
at_end as (with claims_submitted as (from corrected) from $provider_daily_billing)
select * from $changed_days
