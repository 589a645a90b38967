-- Payments, with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(days_instalment), days_instalment, NULL) AS days_instalment,
    if(isfinite(days_entry_payment), days_entry_payment, NULL) AS days_entry_payment,
    if(isfinite(amt_instalment), amt_instalment, NULL) AS amt_instalment,
    if(isfinite(amt_payment), amt_payment, NULL) AS amt_payment
)
FROM installments_payments
