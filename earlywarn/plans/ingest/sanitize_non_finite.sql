WITH cells AS (
    SELECT 'application_train' AS table_name, column_name, value FROM application_train
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(amt|ext|def|obs|cnt_fam)_')))
    UNION ALL
    SELECT 'application_test', column_name, value FROM application_test
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(amt|ext|def|obs|cnt_fam)_')))
    UNION ALL
    SELECT 'bureau', column_name, value FROM bureau
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^amt_|enddate')))
    UNION ALL
    SELECT 'installments_payments', column_name, value FROM installments_payments
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^(amt|days)_')))
    UNION ALL
    SELECT 'credit_card_balance', column_name, value FROM credit_card_balance
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^amt_')))
    UNION ALL
    SELECT 'pos_cash_balance', 'cnt_instalment_future', cnt_instalment_future FROM pos_cash_balance
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (value IS NULL) AS nulls_before,
    count(*) FILTER (isnan(value)) AS nan_count,
    count(*) FILTER (isinf(value)) AS infinite_count,
    nulls_before + nan_count + infinite_count AS nulls_after,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM cells
GROUP BY table_name, column_name
