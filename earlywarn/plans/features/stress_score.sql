-- uses: composite_scores
SELECT dataset, sk_id_curr, stress_score FROM composite_scores WHERE fitted_on = dataset
