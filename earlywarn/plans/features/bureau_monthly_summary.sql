-- uses: bureau_status_flags
SELECT
    sk_id_bureau,
    sum(status_overdue)::BIGINT AS overdue_months,
    sum(status_bad)::BIGINT AS bad_months,
    count(months_balance) AS total_months,
    overdue_months / (total_months + 1) AS overdue_ratio,
    (sum(status_overdue) FILTER (age <= 6))::BIGINT AS recent_overdue_months
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sk_id_bureau ORDER BY months_balance DESC NULLS LAST, status NULLS LAST
    ) AS age
    FROM bureau_status_flags
)
GROUP BY sk_id_bureau
