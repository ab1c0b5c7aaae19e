WITH history (table_name, sk_id_curr) AS (
    SELECT 'bureau', sk_id_curr FROM bureau
    UNION ALL SELECT 'previous_applications', sk_id_curr FROM previous_applications
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'installments_payments', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'credit_card_balance', sk_id_curr FROM credit_card_balance
)
SELECT table_name,
    count(*) AS input_rows,
    count(applications.sk_id_curr) AS kept_rows,
    input_rows - kept_rows AS dropped_rows,
    count(DISTINCT applications.sk_id_curr) AS kept_applicants,
    (SELECT count(*) FROM applications) - kept_applicants AS applicants_without_rows
FROM history LEFT JOIN applications USING (sk_id_curr)
GROUP BY table_name
