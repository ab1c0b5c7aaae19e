SELECT decision, risk_level,
    count(*) AS applicants,
    count(*) / sum(count(*)) OVER () AS applicant_share,
    count(*) FILTER (target IN (0, 1)) AS labelled,
    count(*) FILTER (target = 1) AS defaults,
    avg(target) FILTER (target IN (0, 1)) AS default_rate,
    coalesce(sum(amt_credit) FILTER (isfinite(amt_credit)), 0) AS credit_sum
FROM {{decision_bands}} JOIN applications USING (sk_id_curr)
WHERE score IS NOT NULL
GROUP BY decision, risk_level
