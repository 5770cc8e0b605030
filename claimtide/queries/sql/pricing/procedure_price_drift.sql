with shares as (
    select
        procedure_code,
        date_trunc('month', submitted_at)::date as claim_month,
        band,
        count(*) as claims_count,
        count(*) filter (billed_amount::double <= min_price + (max_price - min_price) * band / 10) / count(*) as share
    from $silver_claims
    join procedure_catalog using (procedure_code), range(11) as bands(band)
    where submitted_at is not null and billed_amount is not null
    group by all
),
changes as (
    select *, abs(share - lag(share) over months) as change, lag(claims_count) over months as claims_before
    from shares
    window months as (partition by procedure_code, band order by claim_month)
)
select
    procedure_code,
    claim_month,
    claims_count,
    max(change) as shift,
    (shift > 0.05 and shift > 1.95 * sqrt(1 / claims_count + 1 / claims_before)) is true as has_drifted
from changes
group by procedure_code, claim_month, claims_count, claims_before
