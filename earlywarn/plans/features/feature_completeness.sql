-- uses: clean_applicants, feature_values
SELECT
    dataset,
    feature AS column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    null_count / row_count AS null_rate,
    101 AS feature_count,
    avg(null_rate) OVER (PARTITION BY dataset) AS mean_null_rate
FROM (
    SELECT dataset, feature, value FROM feature_values
    UNION ALL
    SELECT dataset, 'sk_id_curr', sk_id_curr FROM clean_applicants
    UNION ALL
    SELECT 'train', 'target', target FROM application_train
)
GROUP BY dataset, feature
