-- uses: clean_applicants
SELECT
    dataset,
    sk_id_curr,
    amt_income_total AS income_total,
    amt_credit / nullif(amt_income_total + 1, 0) AS credit_to_income_ratio,
    amt_annuity / nullif(amt_income_total + 1, 0) AS annuity_to_income_ratio,
    amt_credit / nullif(amt_goods_price + 1, 0) AS credit_to_goods_ratio,
    amt_income_total / nullif(cnt_fam_members + 1, 0) AS income_per_person,
    cnt_children,
    cnt_children / nullif(amt_income_total + 1, 0) AS children_income_burden
FROM clean_applicants
