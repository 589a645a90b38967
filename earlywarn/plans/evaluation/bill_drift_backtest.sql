-- uses: clean_payments
WITH cutoffs (cutoff_day) AS (VALUES (0), (-30), (-90), (-180), (-365)),
known AS (
    SELECT *,
        if(days_entry_payment > cutoff_day, NULL, days_entry_payment) AS paid_on,
        if(days_entry_payment > cutoff_day, NULL, amt_payment) AS paid,
        paid_on - days_instalment AS delay,
        row_number() OVER (
            PARTITION BY cutoff_day, sk_id_curr
            ORDER BY days_instalment DESC, sk_id_prev, paid_on, amt_instalment, paid
        ) AS age
    FROM clean_payments
    JOIN cutoffs ON days_instalment <= cutoff_day
),
warnings AS (
    SELECT cutoff_day, target, avg(delay) FILTER (age <= 12) - avg(delay) > 1e-9 AS is_warned
    FROM known
    JOIN application_train USING (sk_id_curr)
    GROUP BY cutoff_day, sk_id_curr, target
)
SELECT
    cutoff_day,
    count(target) AS customers,
    count(*) FILTER (target = 1) AS defaulters,
    count(*) FILTER (is_warned) AS warned,
    count(*) FILTER (is_warned AND target = 1) AS warned_defaulters,
    warned_defaulters / nullif(defaulters, 0) AS capture_rate,
    warned_defaulters / nullif(warned, 0) AS warned_default_rate
FROM cutoffs
LEFT JOIN warnings USING (cutoff_day)
GROUP BY cutoff_day
