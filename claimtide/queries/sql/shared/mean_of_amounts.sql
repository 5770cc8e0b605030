-- Expression: total_billed over priced, half up to six places, in integers because / gives a double.
((((total_billed * 100)::hugeint * 20000 + priced) // (2 * priced))::decimal(20, 0) * 0.000001)::decimal(14, 6)
