SELECT request_id, shape, len(list_distinct(json_keys(data)))::INT AS field_count
FROM {{shaped_requests}}
