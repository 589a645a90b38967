-- Outside credits, with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(amt_credit_sum), amt_credit_sum, NULL) AS amt_credit_sum,
    if(isfinite(amt_credit_sum_debt), amt_credit_sum_debt, NULL) AS amt_credit_sum_debt,
    if(isfinite(amt_credit_max_overdue), amt_credit_max_overdue, NULL) AS amt_credit_max_overdue,
    if(isfinite(days_credit_enddate), days_credit_enddate, NULL) AS days_credit_enddate
)
FROM bureau
