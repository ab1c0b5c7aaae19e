WITH categories AS {{application_categories}},
indicators AS (
    SELECT column_name, category, column_name || '_' || category AS indicator,
        row_number() OVER (ORDER BY column_no, category = 'nan', category)::INT - 1
            AS indicator_index
    FROM (
        SELECT column_no, column_name, category
        FROM categories SEMI JOIN {{eligible_applicants}} USING (sk_id_curr)
        UNION
        SELECT column_no, column_name, 'nan' FROM categories
    )
)
SELECT sk_id_curr, column_name, indicator, indicator_index,
    (SELECT count(*) FROM indicators)::INT AS indicator_count
FROM categories
SEMI JOIN {{eligible_applicants}} USING (sk_id_curr)
JOIN indicators USING (column_name, category)
