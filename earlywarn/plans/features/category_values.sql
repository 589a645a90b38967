-- One row per applicant and category column.
-- uses: clean_applicants
SELECT dataset, sk_id_curr, attribute, value
FROM clean_applicants
UNPIVOT INCLUDE NULLS (value FOR attribute IN (
    code_gender, name_income_type, name_education_type, name_family_status, name_housing_type,
    name_contract_type
))
