SELECT cutoff_percent::INT AS cutoff_percent,
    count(*) FILTER (score < cutoff_percent / 100) AS approved,
    count(*) FILTER (score < cutoff_percent / 100 AND target = 1) AS approved_defaults,
    count(*) FILTER (score > cutoff_percent / 100) AS rejected,
    count(*) FILTER (score > cutoff_percent / 100 AND target = 1) AS rejected_defaults,
    approved_defaults / nullif(approved, 0) AS approved_default_rate,
    rejected_defaults / nullif(rejected, 0) AS reject_precision,
    rejected_defaults / nullif(count(*) FILTER (target = 1), 0) AS reject_recall
FROM (SELECT score, target, unnest(range(101)) AS cutoff_percent FROM {{scored_applicants}})
GROUP BY cutoff_percent
