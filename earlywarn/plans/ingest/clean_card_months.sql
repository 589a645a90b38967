-- Card months, with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(amt_balance), amt_balance, NULL) AS amt_balance,
    if(isfinite(amt_credit_limit_actual), amt_credit_limit_actual, NULL) AS amt_credit_limit_actual,
    if(isfinite(amt_drawings_current), amt_drawings_current, NULL) AS amt_drawings_current,
    if(isfinite(amt_drawings_atm_current), amt_drawings_atm_current, NULL) AS amt_drawings_atm_current,
    if(isfinite(amt_inst_min_regularity), amt_inst_min_regularity, NULL) AS amt_inst_min_regularity
)
FROM credit_card_balance
