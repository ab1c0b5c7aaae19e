SELECT sk_id_curr,
    if(isfinite(ext_risk_score), ext_risk_score, NULL) AS score,
    (score > 0.5)::INT AS predicted_class,
    CASE WHEN score < 0.08 THEN 'APROBAR' WHEN score <= 0.3 THEN 'REVISIÓN MANUAL'
        WHEN score > 0.3 THEN 'RECHAZAR' END AS decision,
    CASE WHEN score <= 0.1 THEN 'Low' WHEN score <= 0.5 THEN 'Medium'
        WHEN score > 0.5 THEN 'High' END AS risk_level
FROM applications
