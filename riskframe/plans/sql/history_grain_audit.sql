SELECT table_name,
    sum(key_rows)::BIGINT AS row_count,
    sum(key_rows - different_rows)::BIGINT AS repeated_rows,
    coalesce(sum(key_rows) FILTER (NOT has_parent), 0)::BIGINT AS orphan_rows,
    count(*) FILTER (NOT has_parent) AS orphan_keys,
    first(id ORDER BY key_rows DESC, id) AS largest_key,
    max(key_rows) AS largest_key_rows
FROM (
    SELECT 'bureau', sk_id_curr, count(*), count(DISTINCT whole_row),
        sk_id_curr IN (SELECT sk_id_curr FROM applications)
    FROM bureau AS whole_row GROUP BY sk_id_curr
    UNION ALL
    SELECT 'bureau_balance', sk_id_bureau, count(*), count(DISTINCT whole_row),
        sk_id_bureau IN (SELECT sk_id_bureau FROM bureau)
    FROM bureau_balance AS whole_row GROUP BY sk_id_bureau
    UNION ALL
    SELECT 'previous_applications', sk_id_curr, count(*), count(DISTINCT whole_row),
        sk_id_curr IN (SELECT sk_id_curr FROM applications)
    FROM previous_applications AS whole_row GROUP BY sk_id_curr
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_curr, count(*), count(DISTINCT whole_row),
        sk_id_curr IN (SELECT sk_id_curr FROM applications)
    FROM pos_cash_balance AS whole_row GROUP BY sk_id_curr
    UNION ALL
    SELECT 'installments_payments', sk_id_curr, count(*), count(DISTINCT whole_row),
        sk_id_curr IN (SELECT sk_id_curr FROM applications)
    FROM installments_payments AS whole_row GROUP BY sk_id_curr
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr, count(*), count(DISTINCT whole_row),
        sk_id_curr IN (SELECT sk_id_curr FROM applications)
    FROM credit_card_balance AS whole_row GROUP BY sk_id_curr
) AS per_key (table_name, id, key_rows, different_rows, has_parent)
GROUP BY table_name
