-- Expression: avg_billed_amount over a positive baseline to two places, halves away from zero, in integers.
case when rolling_7day_avg_billed > 0 then (
    sign(avg_billed_amount) * (
        (
            (abs(avg_billed_amount) * 1000000::hugeint)::hugeint * 2000000
            + (rolling_7day_avg_billed * 10000000000::hugeint)::hugeint
        ) // (2 * (rolling_7day_avg_billed * 10000000000::hugeint)::hugeint)
    )::decimal(24, 0) * 0.01
)::decimal(21, 2) end
