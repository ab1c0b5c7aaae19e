-- The source name and cleaned name of every model feature.
SELECT source_name, regexp_replace(source_name, '[^\p{L}\p{N}]', '_', 'g') AS feature
FROM (
    SELECT DISTINCT column_name AS source_name FROM {{feature_values}} WHERE column_name != 'target'
    UNION ALL
    SELECT unnest(CASE table_name
        WHEN 'applications' THEN [indicator]
        WHEN 'bureau' THEN ['buro_' || indicator || '_mean']
        WHEN 'bureau_balance' THEN ['buro_' || indicator || '_mean_mean']
        WHEN 'previous_applications' THEN ['prev_' || indicator || '_mean']
        WHEN 'pos_cash_balance' THEN ['pos_' || indicator || '_mean']
        ELSE ['cc_' || indicator || '_' || name FOR name IN ['min', 'max', 'mean', 'sum', 'var']]
    END)
    FROM {{category_vocabulary}}
)
