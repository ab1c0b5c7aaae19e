SELECT clean_key,
    bool_or(listed) IS NOT NULL AS is_feature,
    count(request_id) AS requests,
    count(numeric_value) AS numeric_requests,
    count(numeric_value) / (
        SELECT nullif(count(DISTINCT request_id), 0) FROM {{shaped_requests}} WHERE shape = 'ok'
    ) AS coverage
FROM {{clean_request_fields}}
FULL JOIN (SELECT DISTINCT feature AS clean_key, true AS listed FROM {{feature_names}})
    USING (clean_key)
GROUP BY clean_key
