-- Every event of every sequence with the customer's state after it.
-- uses: event_sequences
WITH gaps AS (
    SELECT *,
        lag(event_time) OVER (PARTITION BY sequence, customer_id, merchant_category ORDER BY turn)
            AS previous_time,
        floor((epoch(event_time) - epoch(previous_time)) / 86400)::BIGINT AS gap_days,
        if(merchant_category IN ('SALARY', 'UTILITIES') AND gap_days > 31, gap_days - 30, NULL)
            AS drift_days
    FROM event_sequences
),
running AS (
    SELECT *,
        count(*) OVER so_far AS event_no,
        coalesce(sum(drift_days) FILTER (merchant_category = 'SALARY') OVER so_far, 0)::BIGINT
            AS salary_drift_total,
        coalesce(sum(drift_days) FILTER (merchant_category = 'UTILITIES') OVER so_far, 0)::BIGINT
            AS utility_drift_total,
        count(*) FILTER (merchant_category = 'ATM_WITHDRAWAL') OVER so_far AS atm_count,
        count(*) FILTER (txn_type = 'DEBIT_FAILED_NSF') OVER so_far AS failed_emi
    FROM gaps
    WINDOW so_far AS (PARTITION BY sequence, customer_id ORDER BY turn)
)
SELECT *,
    salary_drift_total + utility_drift_total AS total_drift_days,
    CASE WHEN failed_emi > 0 OR total_drift_days > 15 THEN 9 WHEN total_drift_days > 5 THEN 7 END
        AS stream_zone
FROM running
