-- uses: clean_applicants
SELECT
    dataset,
    sk_id_curr,
    list_avg(scores) AS ext_source_mean,
    list_stddev_samp(scores) AS ext_source_std,
    list_min(scores) AS ext_source_min,
    scores[1] * scores[2] * scores[3] AS ext_source_product,
    (3 - list_count(scores))::INT AS missing_ext_sources
FROM (SELECT *, [ext_source_1, ext_source_2, ext_source_3] AS scores FROM clean_applicants)
