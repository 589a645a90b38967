-- Card months with their ratios, numbered per customer from the newest.
-- uses: clean_card_months
SELECT
    *,
    amt_balance / nullif(amt_credit_limit_actual + 1, 0) AS utilization_rate,
    amt_drawings_atm_current / nullif(amt_drawings_current + 1, 0) AS atm_ratio,
    if(sk_dpd > 0, 1, 0) AS dpd_flag,
    row_number() OVER (
        PARTITION BY sk_id_curr
        ORDER BY months_balance DESC, sk_id_prev, amt_balance, amt_credit_limit_actual,
            amt_drawings_current, amt_drawings_atm_current, amt_inst_min_regularity, sk_dpd
    ) AS age
FROM clean_card_months
