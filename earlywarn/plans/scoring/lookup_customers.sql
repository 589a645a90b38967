-- uses: build_feature_store
SELECT
    request_id, customer_id, sk_id_curr IS NOT NULL AS found, ext_source_mean, bureau_credit_count,
    inst_late_ratio, cc_avg_utilization, pos_dpd_max, risk_zone, stress_score
FROM score_requests
LEFT JOIN (FROM build_feature_store WHERE dataset = 'test') ON customer_id = sk_id_curr::VARCHAR
