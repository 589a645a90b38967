-- uses: build_feature_store
SELECT
    risk_zone,
    risk_zone // 3 AS velocity_level,
    risk_zone % 3 AS acceleration_level,
    count(target) AS applicants,
    count(*) FILTER (target = 1) AS defaulters,
    avg(target) AS default_rate,
    avg(target) / (SELECT nullif(avg(target), 0) FROM application_train) AS lift,
    avg(stress_score) AS mean_stress_score
FROM (SELECT range::INT AS risk_zone FROM range(9))
LEFT JOIN (FROM build_feature_store WHERE dataset = 'train') USING (risk_zone)
GROUP BY risk_zone
