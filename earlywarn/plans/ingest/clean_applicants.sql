-- Both application tables, with NaN and infinities as null.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '^(amt|ext|def|obs|cnt_fam)_')),
    if(
        isfinite(COLUMNS('^(amt|ext|def|obs|cnt_fam)_.*')), COLUMNS('^(amt|ext|def|obs|cnt_fam)_.*'), NULL
    ) AS "\0"
FROM (
    SELECT 'train' AS dataset, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS dataset, * FROM application_test
)
