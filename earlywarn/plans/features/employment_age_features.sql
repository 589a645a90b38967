-- uses: clean_applicants
SELECT
    dataset,
    sk_id_curr,
    days_employed / nullif(days_birth + 1, 0) AS days_employed_ratio,
    if(days_employed < 0, 1, 0) AS employment_gap,
    CASE WHEN days_employed < 0 THEN -days_employed WHEN days_employed >= 0 THEN 0 END
        / (abs(days_birth) + 1) AS employed_to_age_ratio,
    abs(days_birth) / 365 AS age_years,
    if(age_years < 30, 1, 0) AS young_borrower,
    if(age_years > 55, 1, 0) AS senior_borrower
FROM clean_applicants
