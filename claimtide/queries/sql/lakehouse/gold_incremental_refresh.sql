with at_start as $provider_daily_billing,
at_end as $landing_to_gold_run
select * from $changed_days
