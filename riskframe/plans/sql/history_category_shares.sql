SELECT table_name, column_name, sk_id_curr, category,
    concat_ws('_', prefix, column_name, category, 'mean') AS source_name,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name, sk_id_curr) AS share
FROM {{history_categories}}
JOIN (
    VALUES ('bureau', 'buro'), ('previous_applications', 'prev'), ('pos_cash_balance', 'pos')
) AS prefixes (table_name, prefix) USING (table_name)
GROUP BY table_name, prefix, column_name, sk_id_curr, category
