-- uses: model_probabilities
WITH ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY expert, fold ORDER BY probability)
            + (count(*) OVER (PARTITION BY expert, fold, probability) - 1) / 2 AS midrank
    FROM model_probabilities
    WHERE dataset = 'train'
),
aucs AS (
    SELECT expert, fold,
        (sum(midrank * target) - sum(target) * (sum(target) + 1) / 2)
            / nullif(sum(target) * sum(1 - target), 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT *,
    avg(auc) OVER (PARTITION BY expert) AS mean_auc,
    stddev_pop(auc) OVER (PARTITION BY expert) AS std_auc
FROM (SELECT expert, fold, count(*) AS trees FROM expert_trees GROUP BY ALL)
LEFT JOIN aucs USING (expert, fold)
