SELECT customer_id, event_id, event_time, min(event_id) OVER withdrawals AS first_event_id
FROM bank_transactions
WHERE merchant_category = 'ATM_WITHDRAWAL'
WINDOW withdrawals AS (PARTITION BY customer_id ORDER BY event_id)
QUALIFY row_number() OVER withdrawals = 3
