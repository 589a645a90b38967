-- uses: category_values, category_vocabulary
SELECT
    dataset,
    sk_id_curr,
    coalesce(max(code) FILTER (attribute = 'code_gender'), -1)::INT AS code_gender,
    coalesce(max(code) FILTER (attribute = 'name_income_type'), -1)::INT AS name_income_type,
    coalesce(max(code) FILTER (attribute = 'name_education_type'), -1)::INT AS name_education_type,
    coalesce(max(code) FILTER (attribute = 'name_family_status'), -1)::INT AS name_family_status,
    coalesce(max(code) FILTER (attribute = 'name_housing_type'), -1)::INT AS name_housing_type,
    coalesce(max(code) FILTER (attribute = 'name_contract_type'), -1)::INT AS name_contract_type
FROM category_values
LEFT JOIN (SELECT fitted_on AS dataset, * FROM category_vocabulary) USING (dataset, attribute, value)
GROUP BY dataset, sk_id_curr
