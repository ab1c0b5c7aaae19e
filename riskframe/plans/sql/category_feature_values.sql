-- The non-null values of the feature table's category columns.
WITH vocabulary AS {{category_vocabulary}},
history AS {{history_categories}}
SELECT sk_id_curr, column_name, column_value
FROM (
    SELECT sk_id_curr, indicator, (own.category = vocabulary.category)::DOUBLE
    FROM {{application_categories}} AS own JOIN vocabulary USING (column_name)
    WHERE table_name = 'applications'
    UNION ALL
    SELECT sk_id_curr, prefix || indicator || '_mean',
        avg((history.category = vocabulary.category)::DOUBLE)
    FROM history
    JOIN vocabulary USING (table_name, column_name)
    JOIN (
        VALUES ('bureau', 'buro_'), ('previous_applications', 'prev_'), ('pos_cash_balance', 'pos_')
    ) AS prefixes (table_name, prefix) USING (table_name)
    GROUP BY sk_id_curr, prefix, indicator
    UNION ALL
    SELECT sk_id_curr, 'buro_status_' || status || '_mean_mean', mean_share
    FROM {{bureau_status_shares}}
    UNION ALL
    SELECT sk_id_curr, 'cc_name_contract_status_' || category || name[10:], value
    FROM {{credit_card_status_statistics}} UNPIVOT (value FOR name IN (COLUMNS('^indicator_')))
) AS cells (sk_id_curr, column_name, column_value)
SEMI JOIN {{eligible_applicants}} USING (sk_id_curr)
WHERE column_value IS NOT NULL AND column_name IN (SELECT source_name FROM {{feature_names}})
