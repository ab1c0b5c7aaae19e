SELECT table_name, row_count,
    count(*)::INT AS column_count,
    (count(*) FILTER (source_type = 'string'))::INT AS text_columns,
    (count(*) FILTER (source_type != 'string'))::INT AS numeric_columns,
    key_column, distinct_keys
FROM (
    SELECT 'applications', count(*), 'sk_id_curr', count(DISTINCT sk_id_curr)
    FROM applications
    UNION ALL
    SELECT 'bureau', count(*), 'sk_id_curr', count(DISTINCT sk_id_curr)
    FROM bureau
    UNION ALL
    SELECT 'bureau_balance', count(*), 'sk_id_bureau', count(DISTINCT sk_id_bureau)
    FROM bureau_balance
    UNION ALL
    SELECT 'previous_applications', count(*), 'sk_id_curr', count(DISTINCT sk_id_curr)
    FROM previous_applications
    UNION ALL
    SELECT 'pos_cash_balance', count(*), 'sk_id_curr', count(DISTINCT sk_id_curr)
    FROM pos_cash_balance
    UNION ALL
    SELECT 'installments_payments', count(*), 'sk_id_curr', count(DISTINCT sk_id_curr)
    FROM installments_payments
    UNION ALL
    SELECT 'credit_card_balance', count(*), 'sk_id_curr', count(DISTINCT sk_id_curr)
    FROM credit_card_balance
) AS sizes (table_name, row_count, key_column, distinct_keys)
JOIN {{source_columns}} USING (table_name)
GROUP BY table_name, row_count, key_column, distinct_keys
