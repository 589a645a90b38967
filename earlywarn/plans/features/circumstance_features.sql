-- uses: clean_applicants
SELECT
    dataset,
    sk_id_curr,
    coalesce(list_sum(list_value(*COLUMNS('^flag_document'))), 0)::INT AS total_docs_provided,
    list_avg([def_30_cnt_social_circle, def_60_cnt_social_circle]) AS social_circle_default_mean,
    list_avg([obs_30_cnt_social_circle, obs_60_cnt_social_circle]) AS obs_social_circle_mean,
    if(flag_own_car = 'Y', 1, 0) AS owns_car,
    if(flag_own_realty = 'Y', 1, 0) AS owns_realty,
    owns_car + owns_realty AS asset_ownership_score,
    hour_appr_process_start AS hour_appr_process,
    if(hour_appr_process < 9 OR hour_appr_process > 20, 1, 0) AS night_application,
    region_rating_client AS region_rating,
    reg_city_not_live_city AS region_city_diff
FROM clean_applicants
