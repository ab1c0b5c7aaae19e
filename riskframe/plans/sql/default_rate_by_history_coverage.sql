SELECT * EXCLUDE target,
    count(*) AS applicants,
    count(*) FILTER (target IN (0, 1)) AS labelled,
    count(*) FILTER (target = 1) AS defaults,
    avg(target) FILTER (target IN (0, 1)) AS default_rate
FROM (
    SELECT target,
        sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS has_bureau,
        sk_id_curr IN (SELECT sk_id_curr FROM bureau JOIN bureau_balance USING (sk_id_bureau))
            AS has_bureau_balance,
        sk_id_curr IN (SELECT sk_id_curr FROM previous_applications) AS has_previous,
        sk_id_curr IN (SELECT sk_id_curr FROM pos_cash_balance) AS has_pos,
        sk_id_curr IN (SELECT sk_id_curr FROM installments_payments) AS has_installments,
        sk_id_curr IN (SELECT sk_id_curr FROM credit_card_balance) AS has_card
    FROM {{eligible_applicants}}
)
GROUP BY ALL
