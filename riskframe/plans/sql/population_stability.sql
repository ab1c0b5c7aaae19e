WITH sides AS (
    SELECT sk_id_curr, coalesce(target IN (0, 1), false) AS is_base FROM {{eligible_applicants}}
), stored AS (
    SELECT sk_id_curr, column_name AS source_name, column_value AS value
    FROM (FROM {{feature_values}} UNION ALL FROM {{category_feature_values}})
    WHERE isfinite(column_value)
), cells AS (
    SELECT source_name, is_base, value
    FROM sides CROSS JOIN {{feature_names}} LEFT JOIN stored USING (sk_id_curr, source_name)
), ordered AS (
    SELECT source_name, list(value ORDER BY value) AS sorted
    FROM cells WHERE is_base AND value IS NOT NULL GROUP BY source_name
), deciles AS (
    SELECT source_name,
        [sorted[greatest((k * len(sorted) + 9) // 10, 1)] FOR k IN range(10)] AS edges
    FROM ordered
), bins AS (
    SELECT source_name,
        if(value IS NULL, -1,
            coalesce(len([e FOR e IN edges IF value - e > 1e-9 * (1 + abs(e))]), 0)) AS bin,
        count(*) FILTER (is_base) AS base, count(*) FILTER (NOT is_base) AS fresh
    FROM cells LEFT JOIN deciles USING (source_name)
    GROUP BY 1, 2
), shares AS (
    SELECT *,
        (base + 0.5::DOUBLE) / sum(base + 0.5::DOUBLE) OVER feature AS base_share,
        (fresh + 0.5::DOUBLE) / sum(fresh + 0.5::DOUBLE) OVER feature AS new_share
    FROM bins WINDOW feature AS (PARTITION BY source_name)
)
SELECT source_name, sum(base)::BIGINT AS base_rows, sum(fresh)::BIGINT AS new_rows,
    count(*)::INT AS bin_count,
    if(base_rows > 0 AND new_rows > 0,
        sum((new_share - base_share) * ln(new_share / base_share)), NULL) AS stability_index
FROM shares
GROUP BY source_name
