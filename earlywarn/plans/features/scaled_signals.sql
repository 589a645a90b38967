-- One row per applicant and signal, scaled within the own dataset and with the training bounds.
-- uses: history_features
WITH signals AS (
    SELECT dataset, sk_id_curr, unnest(list_distinct([dataset, 'train'])) AS fitted_on, feature, value
    FROM history_features
    UNPIVOT INCLUDE NULLS (value FOR feature IN (
        bill_drift_velocity, credit_exhaust_velocity, credit_util_risk_velocity, dpd_velocity,
        inst_late_ratio, bureau_overdue_ratio, cc_avg_utilization
    ))
),
first_pass AS (
    SELECT *,
        min(coalesce(value, 0)) FILTER (dataset = fitted_on) OVER same_scale AS min_value,
        max(coalesce(value, 0)) FILTER (dataset = fitted_on) OVER same_scale AS max_value,
        (coalesce(value, 0) - min_value) / (max_value - min_value + 1e-9) AS scaled
    FROM signals
    WINDOW same_scale AS (PARTITION BY fitted_on, feature)
),
velocities AS (
    SELECT dataset, sk_id_curr, fitted_on, 'risk_velocity' AS feature,
        sum(scaled ORDER BY first_pass.feature) / 4 AS value
    FROM first_pass
    WHERE first_pass.feature LIKE '%velocity'
    GROUP BY dataset, sk_id_curr, fitted_on
)
SELECT * FROM first_pass
UNION ALL
SELECT *,
    min(value) FILTER (dataset = fitted_on) OVER (PARTITION BY fitted_on) AS min_value,
    max(value) FILTER (dataset = fitted_on) OVER (PARTITION BY fitted_on) AS max_value,
    (value - min_value) / (max_value - min_value + 1e-9) AS scaled
FROM velocities
