-- uses: flagged_card_months
SELECT
    sk_id_curr,
    avg(utilization_rate) AS cc_avg_utilization,
    avg(utilization_rate) FILTER (age <= 6) AS recent_avg_util,
    count(*) FILTER (age <= 6 AND sk_dpd > 0) AS recent_dpd_count,
    avg(amt_balance) FILTER (age <= 6) AS recent_avg_bal,
    recent_avg_util - cc_avg_utilization AS credit_exhaust_velocity
FROM flagged_card_months
GROUP BY sk_id_curr
