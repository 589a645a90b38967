-- uses: score_portfolio, fold_mean_scores
SELECT
    served.risk_tier AS served_tier,
    batch.risk_tier AS batch_tier,
    count(*) AS customers,
    count(*) / (SELECT count(*) FROM application_test) AS share,
    avg(abs(served.risk_score - batch.risk_score)) AS mean_abs_gap,
    max(abs(served.risk_score - batch.risk_score)) AS max_abs_gap
FROM score_portfolio served
JOIN fold_mean_scores batch USING (sk_id_curr)
WHERE dataset = 'test'
GROUP BY served_tier, batch_tier
