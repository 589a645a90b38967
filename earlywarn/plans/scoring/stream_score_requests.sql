-- uses: score_portfolio
SELECT
    request_id,
    requested_at,
    customer_id,
    sk_id_curr IS NOT NULL AS found,
    round(risk_score, 4) AS risk_score,
    risk_tier,
    CASE
        WHEN risk_tier IN ('CRITICAL', 'HIGH') THEN 'Payment Restructure / Holiday'
        WHEN found THEN 'Educational Outreach'
    END AS recommended_action
FROM score_requests
LEFT JOIN (FROM score_portfolio WHERE dataset = 'test') ON customer_id = sk_id_curr::VARCHAR
