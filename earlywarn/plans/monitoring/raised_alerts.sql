-- Every alert of every sequence, numbered per customer.
-- uses: applied_events
SELECT *,
    row_number() OVER (PARTITION BY sequence, customer_id ORDER BY turn, rule = 'failed_debit') AS alert_no
FROM (
    SELECT *, 'salary_drift' AS rule, 'EXCEPTION' AS severity FROM applied_events
    WHERE merchant_category = 'SALARY' AND gap_days > 31
    UNION ALL
    SELECT *, 'utility_drift', 'WARNING' FROM applied_events
    WHERE merchant_category = 'UTILITIES' AND gap_days > 31
    UNION ALL
    SELECT *, 'cash_hoarding', 'METRIC' FROM applied_events
    WHERE merchant_category = 'ATM_WITHDRAWAL' AND atm_count = 3
    UNION ALL
    SELECT * REPLACE (NULL AS drift_days), 'failed_debit', 'CRITICAL' FROM applied_events
    WHERE txn_type = 'DEBIT_FAILED_NSF'
)
