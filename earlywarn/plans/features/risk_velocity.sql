-- uses: scaled_signals
SELECT
    dataset,
    sk_id_curr,
    max(scaled) FILTER (feature = 'bill_drift_velocity') AS bill_drift_scaled,
    max(scaled) FILTER (feature = 'credit_exhaust_velocity') AS credit_exhaust_scaled,
    max(scaled) FILTER (feature = 'credit_util_risk_velocity') AS overdue_scaled,
    max(scaled) FILTER (feature = 'dpd_velocity') AS dpd_scaled,
    max(value) FILTER (feature = 'risk_velocity') AS risk_velocity
FROM scaled_signals
WHERE fitted_on = dataset
GROUP BY ALL
