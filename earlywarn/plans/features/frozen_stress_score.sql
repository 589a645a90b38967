-- uses: composite_scores
SELECT * EXCLUDE (dataset, fitted_on)
FROM composite_scores
WHERE dataset = 'test' AND fitted_on = 'train'
