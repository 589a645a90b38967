-- uses: clean_loan_months
SELECT
    sk_id_curr,
    count(sk_id_prev) AS pos_count,
    avg(sk_dpd::DOUBLE) AS pos_dpd_mean,
    max(sk_dpd) AS pos_dpd_max,
    count(*) FILTER (sk_dpd > 0) AS pos_dpd_count,
    count(*) FILTER (sk_dpd_def > 0) AS pos_dpd_def_count,
    count(*) FILTER (name_contract_status = 'Completed') / count(*) AS pos_completed_ratio,
    max(cnt_instalment_future) AS pos_future_inst_max,
    avg(cnt_instalment_future) AS pos_future_inst_mean
FROM clean_loan_months
GROUP BY sk_id_curr
