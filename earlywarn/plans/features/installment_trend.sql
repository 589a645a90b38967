-- uses: flagged_payments
SELECT
    sk_id_curr,
    avg(payment_delay) AS inst_mean_delay,
    sum(paid_late) / count(*) AS inst_late_ratio,
    avg(payment_delay) FILTER (age <= 12) AS recent_mean_delay,
    sum(paid_late) FILTER (age <= 12) / least(count(*), 12) AS recent_late_ratio,
    sum(underpaid) FILTER (age <= 12) / least(count(*), 12) AS recent_underpaid_r,
    recent_mean_delay - inst_mean_delay AS bill_drift_velocity
FROM flagged_payments
GROUP BY sk_id_curr
