-- uses: flagged_payments
SELECT
    sk_id_curr, sk_id_prev, days_instalment, payment_delay, paid_late, paid_early,
    payment_shortfall, underpaid
FROM flagged_payments
