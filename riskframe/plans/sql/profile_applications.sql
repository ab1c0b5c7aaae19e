WITH fields AS (SELECT * FROM {{source_columns}} WHERE table_name = 'applications')
SELECT *, row_number() OVER (PARTITION BY section ORDER BY total DESC, item)::INT AS item_rank
FROM (
    SELECT 'shape' AS section, 'rows' AS item, count(*) AS total, NULL::DOUBLE AS share
    FROM applications
    UNION ALL
    SELECT 'shape', 'columns', count(*), NULL FROM fields
    UNION ALL
    SELECT 'type', source_type, count(*), NULL FROM fields GROUP BY source_type
    UNION ALL
    SELECT 'target', target::VARCHAR, count(*), count(*) / (SELECT count(target) FROM applications)
    FROM applications WHERE target IS NOT NULL GROUP BY target
    UNION ALL
    SELECT 'missing', column_name, missing_count, missing_share
    FROM {{missing_profile}} WHERE table_name = 'applications' AND missing_rank <= 20
)
