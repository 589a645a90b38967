-- uses: extended_credits
SELECT
    sk_id_curr,
    count(*) AS bureau_credit_count,
    sum(is_active)::BIGINT AS bureau_active_count,
    sum(is_closed)::BIGINT AS bureau_closed_count,
    avg(credit_day_overdue::DOUBLE) AS bureau_avg_overdue_days,
    max(credit_day_overdue) AS bureau_max_overdue_days,
    sum(overdue_flag)::BIGINT AS bureau_total_overdue,
    max(amt_credit_max_overdue) AS bureau_max_amt_overdue,
    coalesce(sum(amt_credit_sum_debt), 0) AS bureau_sum_debt,
    avg(credit_utilization) AS bureau_avg_credit_util,
    max(credit_utilization) AS bureau_max_credit_util,
    avg(overdue_ratio) AS bureau_overdue_ratio,
    coalesce(sum(recent_overdue_months), 0)::BIGINT AS bureau_recent_overdue_months,
    coalesce(sum(bad_months), 0)::BIGINT AS bureau_bad_months,
    coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS bureau_prolong_count,
    avg(days_credit::DOUBLE) AS bureau_avg_days_credit,
    avg(days_credit_enddate) AS bureau_credit_enddate_mean,
    bureau_recent_overdue_months / (bureau_active_count + 1) AS credit_util_risk_velocity
FROM extended_credits
GROUP BY sk_id_curr
