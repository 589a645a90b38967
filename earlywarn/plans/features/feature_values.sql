-- One row per applicant and feature.
-- uses: build_feature_store
SELECT *
FROM (
    SELECT dataset, sk_id_curr, target, COLUMNS(* EXCLUDE (dataset, sk_id_curr, target))::DOUBLE
    FROM build_feature_store
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (dataset, sk_id_curr, target))))
