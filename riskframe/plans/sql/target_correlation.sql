WITH categories AS (
    SELECT column_name, category, target
    FROM {{application_categories}} JOIN {{labelled_applicants}} USING (sk_id_curr)
), vocabulary AS (
    SELECT column_name, category FROM categories UNION SELECT column_name, 'nan' FROM categories
), observations AS (
    SELECT feature, finite_value AS x, if(finite_value IS NULL, NULL, target) AS y
    FROM {{application_figures}} JOIN {{labelled_applicants}} USING (sk_id_curr)
    UNION ALL
    SELECT column_name || '_' || vocabulary.category,
        (vocabulary.category = categories.category)::DOUBLE, target
    FROM vocabulary JOIN categories USING (column_name)
)
SELECT feature, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM observations
GROUP BY feature
