-- The four composite scores, per applicant and dataset whose bounds were used.
-- uses: history_features, scaled_signals
WITH weighted AS (
    SELECT dataset, sk_id_curr, fitted_on,
        max(value) FILTER (feature = 'risk_velocity') AS risk_velocity,
        sum(weight::DOUBLE * scaled ORDER BY feature) AS stress_score
    FROM scaled_signals
    JOIN (
        VALUES ('inst_late_ratio', 0.20), ('bureau_overdue_ratio', 0.20), ('cc_avg_utilization', 0.15),
            ('bill_drift_velocity', 0.15), ('risk_velocity', 0.15), ('dpd_velocity', 0.10),
            ('credit_exhaust_velocity', 0.05)
    ) AS weights (feature, weight) USING (feature)
    GROUP BY ALL
)
SELECT
    dataset,
    sk_id_curr,
    fitted_on,
    risk_velocity,
    coalesce(recent_late_ratio - inst_late_ratio, 0) AS risk_acceleration,
    3 * CASE WHEN risk_velocity > 0.66 THEN 2 WHEN risk_velocity > 0.33 THEN 1 ELSE 0 END
        + CASE WHEN risk_acceleration > 0.05 THEN 2 WHEN risk_acceleration > 0 THEN 1 ELSE 0 END
        AS risk_zone,
    stress_score
FROM weighted
JOIN history_features USING (dataset, sk_id_curr)
