SELECT sk_id_bureau, sk_id_curr, credit_active,
    months_balance_min, months_balance_max, months_balance_size
FROM bureau
LEFT JOIN (
    SELECT sk_id_bureau, min(months_balance) AS months_balance_min,
        max(months_balance) AS months_balance_max, count(*) AS months_balance_size
    FROM bureau_balance
    GROUP BY sk_id_bureau
) USING (sk_id_bureau)
