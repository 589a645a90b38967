-- uses: build_feature_store
SELECT
    dataset,
    sk_id_curr,
    stress_score,
    row_number() OVER down_the_list AS stress_rank,
    ((stress_rank - 1) * 10 // count(*) OVER (PARTITION BY dataset) + 1)::INT AS stress_decile,
    (sum(target) OVER down_the_list)::BIGINT AS defaulters_reached,
    defaulters_reached / nullif(sum(target) OVER (PARTITION BY dataset), 0) AS defaulter_share
FROM build_feature_store
WINDOW down_the_list AS (PARTITION BY dataset ORDER BY round(stress_score, 6) DESC, sk_id_curr)
