WITH figures AS {{application_figures}}
SELECT feature_a, feature_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
        if(b.finite_value IS NULL, NULL, a.finite_value) AS x,
        if(a.finite_value IS NULL, NULL, b.finite_value) AS y
    FROM figures AS a JOIN figures AS b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature
)
GROUP BY feature_a, feature_b
