WITH cells AS (
    SELECT column_name AS source_name, column_value AS value
    FROM (FROM {{feature_values}} UNION ALL FROM {{category_feature_values}})
), described AS (
    SELECT source_name,
        (SELECT count(*) FROM {{eligible_applicants}}) AS applicants,
        count(value) AS known,
        count(*) FILTER (isinf(value)) AS infinite_count,
        min(value) FILTER (isfinite(value)) AS min_value,
        max(value) FILTER (isfinite(value)) AS max_value,
        avg(value) FILTER (isfinite(value)) AS mean_value
    FROM {{feature_names}} LEFT JOIN cells USING (source_name)
    GROUP BY source_name
)
SELECT source_name, applicants - known AS missing_count,
    missing_count / applicants AS missing_share,
    infinite_count, min_value, max_value, mean_value,
    row_number() OVER (ORDER BY known, source_name)::INT AS missing_rank
FROM described
