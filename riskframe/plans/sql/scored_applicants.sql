SELECT *, ext_risk_score AS score
FROM applications
WHERE target IN (0, 1) AND isfinite(ext_risk_score)
