-- Expression: window_sum (six places) over window_days, half up to ten places, in integers.
(((window_sum * 1000000)::hugeint * 20000 + window_days) // (2 * window_days))::decimal(26, 0) * 0.0000000001
