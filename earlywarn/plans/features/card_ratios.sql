-- uses: flagged_card_months
SELECT sk_id_curr, sk_id_prev, months_balance, utilization_rate, atm_ratio, dpd_flag
FROM flagged_card_months
