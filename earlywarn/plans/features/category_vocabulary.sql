-- Each dataset's codes for the values of each category column.
-- uses: category_values
SELECT
    dataset AS fitted_on,
    attribute,
    value,
    row_number() OVER (PARTITION BY dataset, attribute ORDER BY value) - 1 AS code
FROM (SELECT DISTINCT dataset, attribute, value FROM category_values WHERE value IS NOT NULL)
