SELECT
    sk_id_curr,
    sk_id_prev,
    months_balance,
    if(sk_dpd > 0, 1, 0) AS dpd_flag,
    if(sk_dpd_def > 0, 1, 0) AS dpd_def_flag,
    if(name_contract_status = 'Completed', 1, 0) AS completed
FROM pos_cash_balance
