-- uses: score_portfolio, category_values
WITH members AS (
    SELECT *, coalesce(value, '(missing)') AS segment, if(risk_score >= 0.4, 1, 0) AS flagged
    FROM score_portfolio
    JOIN category_values USING (dataset, sk_id_curr)
    WHERE dataset = 'train'
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY attribute, segment ORDER BY risk_score)
            + (count(*) OVER (PARTITION BY attribute, segment, risk_score) - 1) / 2 AS midrank
    FROM members
)
SELECT
    attribute,
    segment,
    count(*) AS applicants,
    sum(target)::BIGINT AS defaulters,
    avg(flagged) AS flagged_rate,
    avg(flagged) FILTER (target = 1) AS capture_rate,
    avg(flagged) FILTER (target = 0) AS false_alarm_rate,
    (sum(midrank * target) - defaulters * (defaulters + 1) / 2)
        / nullif(defaulters * (applicants - defaulters), 0) AS auc
FROM ranked
GROUP BY attribute, segment
