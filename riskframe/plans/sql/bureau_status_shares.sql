WITH months AS (
    SELECT sk_id_bureau, coalesce(status, 'nan') AS status
    FROM bureau_balance SEMI JOIN bureau USING (sk_id_bureau)
), statuses AS (
    SELECT status FROM months UNION SELECT 'nan'
)
SELECT sk_id_curr, status,
    avg(coalesce(status_months, 0) / months_balance_size) AS mean_share,
    count(months_balance_size) AS loan_count
FROM (
    SELECT *, unnest((SELECT list(status) FROM statuses)) AS status FROM {{bureau_loan_summary}}
)
LEFT JOIN (SELECT *, count(*) AS status_months FROM months GROUP BY ALL)
    USING (sk_id_bureau, status)
GROUP BY sk_id_curr, status
