-- Payments with their flags, numbered per customer from the newest.
-- uses: clean_payments
SELECT
    *,
    days_entry_payment - days_instalment AS payment_delay,
    if(payment_delay > 0, 1, 0) AS paid_late,
    if(payment_delay < 0, 1, 0) AS paid_early,
    amt_instalment - amt_payment AS payment_shortfall,
    if(payment_shortfall > 0, 1, 0) AS underpaid,
    row_number() OVER (
        PARTITION BY sk_id_curr
        ORDER BY days_instalment DESC, sk_id_prev, days_entry_payment, amt_instalment, amt_payment
    ) AS age
FROM clean_payments
