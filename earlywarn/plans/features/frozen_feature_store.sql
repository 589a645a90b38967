-- uses: form_features, category_codes, frozen_category_codes, history_features, composite_scores
SELECT dataset, sk_id_curr, target, * EXCLUDE (dataset, sk_id_curr, target, fitted_on)
FROM form_features
JOIN (
    SELECT * FROM category_codes WHERE dataset = 'train'
    UNION ALL
    SELECT 'test', * EXCLUDE (unseen_values) FROM frozen_category_codes
) USING (dataset, sk_id_curr)
JOIN history_features USING (dataset, sk_id_curr)
JOIN composite_scores USING (dataset, sk_id_curr)
WHERE fitted_on = 'train'
