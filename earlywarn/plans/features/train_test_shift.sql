-- uses: feature_values
SELECT
    feature,
    avg((value IS NULL)::INT) FILTER (dataset = 'train') AS train_null_rate,
    avg((value IS NULL)::INT) FILTER (dataset = 'test') AS test_null_rate,
    avg(value) FILTER (dataset = 'train') AS train_mean,
    avg(value) FILTER (dataset = 'test') AS test_mean,
    stddev_samp(value) FILTER (dataset = 'train') AS train_std,
    if(train_std >= 1e-9, (test_mean - train_mean) / train_std, NULL) AS mean_shift
FROM feature_values
GROUP BY feature
