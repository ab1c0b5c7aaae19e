-- The AUC from the mean ranks of the positives (Mann-Whitney).
SELECT feature,
    count(finite_value) FILTER (target = 1) AS positives,
    count(finite_value) FILTER (target = 0) AS negatives,
    (sum(mean_rank) FILTER (target = 1 AND finite_value IS NOT NULL)
        - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT feature, target, finite_value,
        rank() OVER (PARTITION BY feature ORDER BY finite_value NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, finite_value) - 1) / 2 AS mean_rank
    FROM {{labelled_applicants}} JOIN {{application_figures}} USING (sk_id_curr)
)
GROUP BY feature
