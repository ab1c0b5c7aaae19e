SELECT band, count(*) AS row_count, count(*) FILTER (target = 1) AS defaults,
    min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
    avg(target) AS default_rate
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY score) - 1) // count(*) OVER ())::INT AS band
    FROM {{scored_applicants}}
)
GROUP BY band
