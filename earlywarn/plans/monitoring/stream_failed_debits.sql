SELECT
    event_id, customer_id, event_time, merchant_category, amount, balance_after,
    row_number() OVER (PARTITION BY customer_id ORDER BY event_id) AS failed_emi
FROM bank_transactions
WHERE txn_type = 'DEBIT_FAILED_NSF'
