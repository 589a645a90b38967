-- uses: flagged_payments
SELECT
    sk_id_curr,
    count(sk_id_prev) AS inst_count,
    avg(payment_delay) AS inst_mean_delay,
    max(payment_delay) AS inst_max_delay,
    stddev_samp(payment_delay) AS inst_std_delay,
    sum(paid_late)::BIGINT AS inst_late_count,
    sum(paid_late) / count(*) AS inst_late_ratio,
    sum(paid_early) / count(*) AS inst_early_ratio,
    sum(underpaid)::BIGINT AS inst_underpaid_count,
    sum(underpaid) / count(*) AS inst_underpaid_ratio,
    coalesce(sum(payment_shortfall), 0) AS inst_shortfall_sum,
    avg(payment_shortfall) AS inst_shortfall_mean,
    coalesce(sum(amt_payment), 0) AS inst_amt_payment_sum,
    coalesce(sum(amt_instalment), 0) AS inst_amt_instalment_sum,
    coalesce(inst_std_delay, 0) AS payment_timing_erraticism
FROM flagged_payments
GROUP BY sk_id_curr
