-- uses: final_states
SELECT
    customer_id, last_salary_date, salary_drift_days, last_utility_date, utility_drift_days,
    atm_count, failed_emi, current_balance, risk_alerts, stream_zone
FROM final_states
WHERE sequence = 'time'
