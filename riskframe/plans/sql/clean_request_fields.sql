WITH members AS (
    SELECT request_id,
        unnest(json_keys(data)) AS raw_key,
        unnest(json_extract(data, '$.*')) AS value,
        unnest(range(len(json_keys(data)))) AS place
    FROM (SELECT DISTINCT request_id, data FROM {{shaped_requests}})
)
SELECT request_id,
    regexp_replace(raw_key, '[^\p{L}\p{N}]', '_', 'g') AS clean_key,
    raw_key,
    (count(*) OVER same_key)::INT AS occurrences,
    CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        ELSE coalesce(lower(json_type(value)), 'null') END AS value_kind,
    CASE WHEN value_kind = 'boolean' THEN ((value ->> '$') = 'true')::DOUBLE
        WHEN regexp_full_match(value ->> '$', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(value ->> '$' AS DOUBLE) END AS numeric_value
FROM members
WINDOW same_key AS (PARTITION BY request_id, clean_key)
QUALIFY place = max(place) OVER same_key
