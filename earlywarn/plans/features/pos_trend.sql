SELECT
    sk_id_curr,
    avg(sk_dpd::DOUBLE) AS pos_dpd_mean,
    avg(sk_dpd::DOUBLE) FILTER (age <= 6) AS pos_recent_dpd_mean,
    count(*) FILTER (age <= 6 AND sk_dpd > 0) AS pos_recent_dpd_count,
    pos_recent_dpd_mean - pos_dpd_mean AS dpd_velocity
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sk_id_curr ORDER BY months_balance DESC, sk_id_prev, sk_dpd
    ) AS age
    FROM pos_cash_balance
)
GROUP BY sk_id_curr
