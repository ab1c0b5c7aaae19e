SELECT
    CASE target WHEN 1 THEN 'defaulted' WHEN 0 THEN 'repaid' ELSE 'unlabelled' END AS label_group,
    feature,
    count(*) AS row_count,
    count(*) - count(finite_value) AS missing_count,
    min(finite_value) AS min_value,
    max(finite_value) AS max_value,
    avg(finite_value) AS mean_value,
    var_samp(finite_value) AS var_value
FROM applications JOIN {{application_figures}} USING (sk_id_curr)
GROUP BY label_group, feature
