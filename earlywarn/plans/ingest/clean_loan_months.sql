-- Loan months, with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(cnt_instalment_future), cnt_instalment_future, NULL) AS cnt_instalment_future
)
FROM pos_cash_balance
