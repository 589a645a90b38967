-- Every applicant's probability under every stored model, by walking each tree from its root.
-- uses: clean_applicants, feature_values
WITH RECURSIVE tree_nodes AS (SELECT tree_id, unnest(nodes, recursive := true) FROM expert_trees),
walk AS (
    SELECT dataset, sk_id_curr, unnest((SELECT list(tree_id) FROM expert_trees)) AS tree_id, 0 AS node
    FROM clean_applicants
    UNION ALL
    SELECT dataset, sk_id_curr, tree_id,
        CASE WHEN value IS NULL THEN if_null WHEN value < threshold THEN if_less ELSE if_not_less END
    FROM walk
    JOIN tree_nodes USING (tree_id, node)
    JOIN feature_values USING (dataset, sk_id_curr, feature)
)
SELECT
    dataset,
    sk_id_curr,
    target,
    expert,
    fold,
    fold = max(fold) OVER (PARTITION BY expert) AS is_serving,
    1 / (1 + exp(-sum(leaf_value ORDER BY tree_id))) AS probability
FROM walk
JOIN tree_nodes USING (tree_id, node)
JOIN expert_trees USING (tree_id)
JOIN clean_applicants USING (dataset, sk_id_curr)
GROUP BY dataset, sk_id_curr, target, expert, fold
