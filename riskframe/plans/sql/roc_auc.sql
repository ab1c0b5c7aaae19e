-- The AUC from the mean ranks of the positives (Mann-Whitney).
SELECT
    count(score) FILTER (target = 1) AS positives,
    count(score) FILTER (target = 0) AS negatives,
    (sum(mean_rank) FILTER (target = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT target, score,
        rank() OVER (ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mean_rank
    FROM {{scored_applicants}}
)
