-- uses: scaled_signals
SELECT
    dataset, feature, count(*) - count(value) AS zero_filled, min_value, max_value,
    avg(scaled) AS scaled_mean
FROM scaled_signals
WHERE fitted_on = dataset
GROUP BY ALL
