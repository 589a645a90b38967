-- Every applicant with the 28 application features that are not category codes.
-- uses: affordability_features, employment_age_features, external_score_features, circumstance_features
SELECT * EXCLUDE (cnt_children, children_income_burden), cnt_children, children_income_burden
FROM affordability_features
JOIN employment_age_features USING (dataset, sk_id_curr)
JOIN external_score_features USING (dataset, sk_id_curr)
JOIN circumstance_features USING (dataset, sk_id_curr)
