-- Expression: a positive raw billed_amount, half up to cents from its shortest decimal form; null if it doesn't fit.
if(billed_amount < 0.001, 0, try_cast(billed_amount::varchar as decimal(10, 2)))::decimal(10, 2)
