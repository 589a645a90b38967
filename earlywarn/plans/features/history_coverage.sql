-- uses: clean_applicants
SELECT
    dataset,
    sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS has_bureau,
    sk_id_curr IN (SELECT sk_id_curr FROM installments_payments) AS has_installments,
    sk_id_curr IN (SELECT sk_id_curr FROM credit_card_balance) AS has_cards,
    sk_id_curr IN (SELECT sk_id_curr FROM pos_cash_balance) AS has_pos,
    count(*) AS applicants,
    sum(target)::BIGINT AS defaulters,
    sum(target) / count(*) AS default_rate
FROM clean_applicants
GROUP BY ALL
