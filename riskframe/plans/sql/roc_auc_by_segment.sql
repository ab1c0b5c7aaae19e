-- The AUC from the mean ranks of the positives (Mann-Whitney).
SELECT column_name, category,
    count(score) FILTER (target = 1) AS positives,
    count(score) FILTER (target = 0) AS negatives,
    (sum(mean_rank) FILTER (target = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT column_name, category, target, score,
        rank() OVER (PARTITION BY column_name, category ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY column_name, category, score) - 1) / 2 AS mean_rank
    FROM {{scored_applicants}} JOIN {{application_categories}} USING (sk_id_curr)
)
GROUP BY column_name, category
