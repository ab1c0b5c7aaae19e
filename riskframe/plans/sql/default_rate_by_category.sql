WITH labelled AS {{labelled_applicants}}
SELECT column_name, category,
    count(*) AS applicants,
    count(*) / (SELECT count(*) FROM labelled) AS applicant_share,
    count(*) FILTER (target = 1) AS defaults,
    avg(target) AS default_rate,
    avg(target) / (SELECT nullif(avg(target), 0) FROM labelled) AS lift
FROM labelled JOIN {{application_categories}} USING (sk_id_curr)
GROUP BY column_name, category
