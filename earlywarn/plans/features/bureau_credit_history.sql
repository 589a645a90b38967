-- uses: extended_credits
SELECT
    sk_id_curr, sk_id_bureau, credit_utilization, overdue_flag, is_active, is_closed,
    overdue_months, bad_months, total_months, overdue_ratio, recent_overdue_months
FROM extended_credits
