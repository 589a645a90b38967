-- Outside credits with their flags and monthly summary.
-- uses: clean_credits, bureau_monthly_summary
SELECT
    *,
    amt_credit_sum_debt / nullif(amt_credit_sum + 1, 0) AS credit_utilization,
    if(credit_day_overdue > 0, 1, 0) AS overdue_flag,
    if(credit_active = 'Active', 1, 0) AS is_active,
    if(credit_active = 'Closed', 1, 0) AS is_closed
FROM clean_credits
LEFT JOIN bureau_monthly_summary USING (sk_id_bureau)
