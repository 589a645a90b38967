-- uses: model_probabilities
SELECT
    sk_id_curr,
    avg(probability) FILTER (expert = 'historian') AS risk_hist,
    avg(probability) FILTER (expert = 'behavioral') AS risk_beh,
    0.1 * risk_hist + 0.9 * risk_beh AS risk_score,
    CASE
        WHEN risk_score >= 0.6 THEN 'CRITICAL' WHEN risk_score >= 0.4 THEN 'HIGH'
        WHEN risk_score >= 0.2 THEN 'MEDIUM' ELSE 'LOW'
    END AS risk_tier
FROM model_probabilities
WHERE dataset = 'test'
GROUP BY sk_id_curr
