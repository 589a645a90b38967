-- uses: score_portfolio
SELECT
    dataset,
    risk_tier,
    count(*) AS customers,
    customers / sum(customers) OVER (PARTITION BY dataset) AS share,
    avg(risk_score) AS mean_risk_score,
    (rank() OVER (PARTITION BY dataset ORDER BY customers DESC, risk_tier))::INT AS size_rank
FROM score_portfolio
GROUP BY dataset, risk_tier
