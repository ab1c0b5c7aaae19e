SELECT *, max(class_rows) OVER () / class_rows AS weight
FROM (
    SELECT sk_id_curr, target, count(*) OVER (PARTITION BY target) AS class_rows
    FROM {{labelled_applicants}}
)
