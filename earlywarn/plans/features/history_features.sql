-- Every applicant with the 63 features from their histories.
-- uses: clean_applicants, bureau_profile, installment_profile, installment_trend
-- uses: card_profile, card_trend, pos_profile, pos_trend
SELECT
    dataset,
    sk_id_curr,
    target,
    bureau_profile.* EXCLUDE (sk_id_curr),
    installment_profile.* EXCLUDE (sk_id_curr),
    recent_mean_delay, recent_late_ratio, recent_underpaid_r, bill_drift_velocity,
    card_profile.* EXCLUDE (sk_id_curr, liquidity_momentum),
    recent_avg_util, recent_dpd_count, recent_avg_bal, credit_exhaust_velocity, liquidity_momentum,
    pos_profile.* EXCLUDE (sk_id_curr),
    pos_recent_dpd_mean, pos_recent_dpd_count, dpd_velocity
FROM clean_applicants
LEFT JOIN bureau_profile USING (sk_id_curr)
LEFT JOIN installment_profile USING (sk_id_curr)
LEFT JOIN installment_trend USING (sk_id_curr)
LEFT JOIN card_profile USING (sk_id_curr)
LEFT JOIN card_trend USING (sk_id_curr)
LEFT JOIN pos_profile USING (sk_id_curr)
LEFT JOIN pos_trend USING (sk_id_curr)
