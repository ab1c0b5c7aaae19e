WITH seen AS (
    SELECT 'applications' AS table_name, column_name, category, 1 AS weight
    FROM {{application_categories}} SEMI JOIN {{eligible_applicants}} USING (sk_id_curr)
    UNION ALL
    SELECT table_name, column_name, category, 1
    FROM {{history_categories}} SEMI JOIN applications USING (sk_id_curr)
    UNION ALL
    SELECT table_name, column_name, 'nan', 0 FROM {{source_columns}} WHERE source_type = 'string'
)
SELECT table_name, column_name, category,
    column_name || '_' || category AS indicator,
    row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY category = 'nan', category
    )::INT - 1 AS category_index,
    sum(weight)::BIGINT AS row_count
FROM seen
GROUP BY table_name, column_name, category
