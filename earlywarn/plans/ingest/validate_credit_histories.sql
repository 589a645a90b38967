-- uses: clean_applicants, clean_credits, clean_payments, clean_card_months, clean_loan_months
WITH history (table_name, whole_row, natural_key, dated, owner) AS (
    SELECT 'bureau', dense_rank() OVER (ORDER BY t), dense_rank() OVER (ORDER BY sk_id_bureau),
        days_credit, sk_id_curr
    FROM clean_credits t
    UNION ALL
    SELECT 'bureau_balance', dense_rank() OVER (ORDER BY t),
        dense_rank() OVER (ORDER BY sk_id_bureau, months_balance), months_balance, sk_id_bureau
    FROM bureau_balance t
    UNION ALL
    SELECT 'installments_payments', dense_rank() OVER (ORDER BY t),
        dense_rank() OVER (ORDER BY sk_id_curr, sk_id_prev, days_instalment), days_instalment, sk_id_curr
    FROM clean_payments t
    UNION ALL
    SELECT 'credit_card_balance', dense_rank() OVER (ORDER BY t),
        dense_rank() OVER (ORDER BY sk_id_curr, sk_id_prev, months_balance), months_balance, sk_id_curr
    FROM clean_card_months t
    UNION ALL
    SELECT 'pos_cash_balance', dense_rank() OVER (ORDER BY t),
        dense_rank() OVER (ORDER BY sk_id_curr, sk_id_prev, months_balance), months_balance, sk_id_curr
    FROM clean_loan_months t
),
marked AS (
    SELECT *,
        count(*) OVER (PARTITION BY table_name, owner) AS owner_rows,
        if(table_name = 'bureau_balance',
            owner NOT IN (SELECT sk_id_bureau FROM bureau),
            owner NOT IN (SELECT sk_id_curr FROM clean_applicants)) AS is_orphan
    FROM history
)
SELECT
    table_name,
    count(owner) AS row_count,
    count(owner) - count(DISTINCT whole_row) AS repeated_rows,
    count(owner) - count(DISTINCT natural_key) AS repeated_keys,
    count(owner) - count(dated) AS undated_rows,
    count(DISTINCT owner) AS owners,
    coalesce(max(owner_rows), 0) AS largest_owner_rows,
    count(*) FILTER (is_orphan) AS orphan_rows
FROM (
    VALUES ('bureau'), ('bureau_balance'), ('installments_payments'), ('credit_card_balance'),
        ('pos_cash_balance')
) AS names (table_name)
LEFT JOIN marked USING (table_name)
GROUP BY table_name
