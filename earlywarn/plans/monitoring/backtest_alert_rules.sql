WITH trials AS (
    SELECT rule, category, threshold::INTEGER AS threshold, threshold = in_use AS in_service
    FROM (VALUES
        ('salary_drift', 'SALARY', 30, 40, 31),
        ('utility_drift', 'UTILITIES', 30, 40, 31),
        ('cash_hoarding', 'ATM_WITHDRAWAL', 1, 10, 3)
    ) AS rules(rule, category, lowest, highest, in_use), unnest(generate_series(lowest, highest)) AS tried(threshold)
),
events AS (
    SELECT
        customer_id,
        merchant_category AS category,
        epoch_us(event_time) AS micros,
        row_number() OVER alike AS number,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER alike)) // 86400000000 AS gap
    FROM bank_transactions
    WINDOW alike AS (PARTITION BY customer_id, merchant_category ORDER BY event_time)
),
outcomes AS (
    SELECT customer_id, min(epoch_us(event_time)) FILTER (txn_type = 'DEBIT_FAILED_NSF') AS bounce
    FROM bank_transactions
    GROUP BY ALL
),
warnings AS (
    SELECT rule, threshold, customer_id, (bounce - min(micros)) / 86400000000 AS lead_days
    FROM events JOIN trials USING (category) JOIN outcomes USING (customer_id)
    WHERE if(rule = 'cash_hoarding', number = threshold, gap > threshold) AND (bounce IS NULL OR micros < bounce)
    GROUP BY rule, threshold, customer_id, bounce
)
SELECT
    rule,
    threshold,
    in_service,
    (SELECT count(*) FROM outcomes) AS customers,
    (SELECT count(bounce) FROM outcomes) AS bounced,
    count(customer_id) AS warned,
    count(lead_days) AS warned_bounced,
    count(lead_days) / (SELECT nullif(count(bounce), 0) FROM outcomes) AS capture_rate,
    count(lead_days) / nullif(count(customer_id), 0) AS warned_bounce_rate,
    median(lead_days) AS median_lead_days
FROM trials LEFT JOIN warnings USING (rule, threshold)
GROUP BY rule, threshold, in_service
