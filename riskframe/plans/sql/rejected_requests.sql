SELECT request_id, if(shape = 'ok', 'bad_value', 'bad_shape') AS error, bad_feature, body
FROM {{shaped_requests}}
LEFT JOIN (
    SELECT request_id, min(clean_key) AS bad_feature
    FROM {{clean_request_fields}}
    WHERE numeric_value IS NULL AND value_kind != 'null'
        AND clean_key IN (SELECT feature FROM {{application_figures}})
    GROUP BY request_id
) USING (request_id)
WHERE shape != 'ok' OR bad_feature IS NOT NULL
