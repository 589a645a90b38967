-- uses: final_states
SELECT * EXCLUDE (sequence, salary_drift_days, utility_drift_days, risk_alerts)
FROM final_states
WHERE sequence = 'arrival'
