-- DuckDB also accepts bare NaN, Infinity and trailing commas, so those are ruled out by hand.
WITH checked AS (
    SELECT *,
        if(json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]'), body, NULL)
            AS document
    FROM risk_requests
), opened AS (
    SELECT *,
        [member[2] FOR member IN list_zip(json_keys(document), json_extract(document, '$.*'))
            IF member[1] = 'data'] AS candidates
    FROM checked
)
SELECT request_id, sk_id_curr, sent_at, channel, body,
    CASE
        WHEN document IS NULL THEN 'invalid_json'
        WHEN json_type(document) != 'OBJECT' THEN 'not_object'
        WHEN len(candidates) = 0 THEN 'no_data'
        WHEN json_type(candidates[-1]) = 'OBJECT' THEN 'ok'
        ELSE 'data_not_object'
    END AS shape,
    if(shape = 'ok', candidates[-1], NULL) AS data
FROM opened
