-- uses: parse_transaction_feed
WITH deliveries AS (
    SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount,
                      if(isfinite(balance_after), balance_after, NULL) AS balance_after)
    FROM (
        SELECT 0 AS source, event_id AS arrival, customer_id, make_timestamp(epoch_us(event_time)) AS utc_time,
               merchant_category, amount, txn_type, balance_after
        FROM bank_transactions
        UNION ALL
        SELECT 1, line_id, customer_id, make_timestamp(epoch_us(event_time)),
               merchant_category, amount, txn_type, balance_after
        FROM parse_transaction_feed
    )
),
first_deliveries AS (
    SELECT *, date_trunc('month', utc_time)::DATE AS month_start, if(txn_type = 'DEBIT_FAILED_NSF', 0, amount) AS moved
    FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, utc_time, merchant_category, amount, txn_type, balance_after ORDER BY source, arrival
    ) = 1
),
calendar AS (
    SELECT
        customer_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM first_deliveries
    GROUP BY customer_id
),
months AS (
    SELECT
        customer_id,
        month_start,
        count(arrival) AS events,
        count(*) FILTER (txn_type = 'DEBIT_FAILED_NSF') AS failed_debits,
        coalesce(sum(moved), 0) AS net_flow,
        coalesce(sum(moved) FILTER (merchant_category = 'SALARY'), 0) AS salary_flow,
        coalesce(sum(moved) FILTER (merchant_category = 'ATM_WITHDRAWAL'), 0) AS cash_flow,
        coalesce(sum(moved) FILTER (merchant_category = 'LENDING_APP_REPAYMENT'), 0) AS lending_app_flow,
        coalesce(sum(moved) FILTER (merchant_category = 'DINING'), 0) AS dining_flow
    FROM calendar LEFT JOIN first_deliveries USING (customer_id, month_start)
    GROUP BY customer_id, month_start
),
balanced AS (
    SELECT *, (
        SELECT balance_after
        FROM first_deliveries AS known
        WHERE known.customer_id = months.customer_id AND known.month_start <= months.month_start
            AND balance_after IS NOT NULL
        ORDER BY utc_time DESC, source DESC, arrival DESC
        LIMIT 1
    ) AS closing_balance
    FROM months
)
SELECT
    *,
    salary_flow - lag(salary_flow) OVER history AS salary_change,
    closing_balance - lag(closing_balance) OVER history AS balance_change
FROM balanced
WINDOW history AS (PARTITION BY customer_id ORDER BY month_start)
