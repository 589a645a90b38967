-- uses: score_portfolio
WITH blended AS (
    SELECT *,
        historian_percent / 100 AS historian_weight,
        (100 - historian_percent) / 100 AS behavioral_weight,
        historian_weight * risk_hist + behavioral_weight * risk_beh AS blend
    FROM (SELECT *, unnest(range(10, 91, 5))::INT AS historian_percent FROM score_portfolio)
    WHERE dataset = 'train'
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY historian_percent ORDER BY blend)
            + (count(*) OVER (PARTITION BY historian_percent, blend) - 1) / 2 AS midrank
    FROM blended
),
aucs AS (
    SELECT historian_percent, historian_weight, behavioral_weight,
        (sum(midrank * target) - sum(target) * (sum(target) + 1) / 2)
            / nullif(sum(target) * sum(1 - target), 0) AS auc
    FROM ranked
    GROUP BY ALL
)
SELECT *,
    if(auc IS NULL, historian_percent = 50, rank() OVER (ORDER BY auc DESC, historian_percent) = 1)
        AS is_best
FROM aucs
