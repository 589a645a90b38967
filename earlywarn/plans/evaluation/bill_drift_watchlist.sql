-- uses: installment_trend
SELECT
    (rank() OVER (ORDER BY round(bill_drift_velocity, 9) DESC, sk_id_curr))::INT AS drift_rank,
    sk_id_curr,
    inst_mean_delay,
    recent_mean_delay,
    bill_drift_velocity,
    recent_late_ratio - inst_late_ratio AS risk_acceleration
FROM installment_trend
WHERE bill_drift_velocity IS NOT NULL
QUALIFY drift_rank <= 20
