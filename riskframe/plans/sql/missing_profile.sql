SELECT table_name, column_name,
    count(*) FILTER (is_missing) AS missing_count,
    missing_count / count(*) AS missing_share,
    row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name)::INT
        AS missing_rank
FROM {{source_cells}}
GROUP BY table_name, column_name
