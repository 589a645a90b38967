-- uses: clean_applicants
WITH per_score AS (
    SELECT
        score_name,
        score,
        count(score) FILTER (target = 1) AS defaulters,
        count(score) FILTER (target = 0) AS others
    FROM clean_applicants
    UNPIVOT INCLUDE NULLS (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE dataset = 'train'
    GROUP BY score_name, score
)
SELECT
    score_name,
    sum(defaulters)::BIGINT AS positives,
    sum(others)::BIGINT AS negatives,
    count(score) AS distinct_scores,
    sum(defaulters * (others_from_here - others / 2)) / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, sum(others) OVER (PARTITION BY score_name ORDER BY score DESC) AS others_from_here FROM per_score)
GROUP BY score_name
