SELECT
    *,
    if(status IN ('1', '2', '3', '4', '5'), 1, 0) AS status_overdue,
    if(status IN ('3', '4', '5'), 1, 0) AS status_bad
FROM bureau_balance
