-- Each customer's state at the end of every sequence.
-- uses: applied_events, raised_alerts
WITH states AS (
    SELECT
        sequence,
        customer_id,
        arg_max(event_id, turn) AS last_event_id,
        count(*) AS events_applied,
        arg_max(event_time, turn) FILTER (merchant_category = 'SALARY') AS last_salary_date,
        max(salary_drift_total) AS salary_drift_total,
        arg_max(event_time, turn) FILTER (merchant_category = 'UTILITIES') AS last_utility_date,
        max(utility_drift_total) AS utility_drift_total,
        max(atm_count) AS atm_count,
        max(failed_emi) AS failed_emi,
        arg_max_null(balance_after, turn) AS current_balance,
        arg_max_null(stream_zone, turn) AS stream_zone
    FROM applied_events
    GROUP BY ALL
),
lists AS (
    SELECT
        sequence,
        customer_id,
        list(drift_days ORDER BY alert_no) FILTER (rule = 'salary_drift') AS salary,
        list(drift_days ORDER BY alert_no) FILTER (rule = 'utility_drift') AS utility,
        list(severity ORDER BY alert_no) AS severities
    FROM raised_alerts
    GROUP BY ALL
)
SELECT
    states.*,
    coalesce(salary, []) AS salary_drift_days,
    coalesce(utility, []) AS utility_drift_days,
    coalesce(severities, []) AS risk_alerts
FROM states
LEFT JOIN lists USING (sequence, customer_id)
