-- uses: flagged_card_months
SELECT
    sk_id_curr,
    count(sk_id_prev) AS cc_count,
    avg(amt_balance) AS cc_avg_balance,
    max(amt_balance) AS cc_max_balance,
    min(amt_balance) AS cc_min_balance,
    avg(utilization_rate) AS cc_avg_utilization,
    max(utilization_rate) AS cc_max_utilization,
    stddev_samp(amt_balance) AS cc_balance_std,
    coalesce(sum(amt_drawings_current), 0) AS cc_total_drawings,
    avg(atm_ratio) AS cc_atm_drawings_ratio,
    sum(dpd_flag)::BIGINT AS cc_dpd_count,
    max(sk_dpd) AS cc_max_dpd,
    avg(amt_inst_min_regularity) AS cc_avg_min_payment,
    (cc_min_balance - cc_avg_balance) / (cc_max_balance - cc_min_balance + 1) AS liquidity_momentum
FROM flagged_card_months
GROUP BY sk_id_curr
