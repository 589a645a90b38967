-- uses: composite_scores
SELECT dataset, sk_id_curr, risk_velocity, risk_acceleration, risk_zone
FROM composite_scores
WHERE fitted_on = dataset
