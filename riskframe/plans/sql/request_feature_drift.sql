WITH sent AS (
    SELECT sent_at::DATE AS sent_date, feature, if(isfinite(value), value, NULL) AS finite_value
    FROM (SELECT DISTINCT * FROM {{align_request_features}})
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE request_id)))
    JOIN (SELECT DISTINCT request_id, sent_at FROM risk_requests) USING (request_id)
    WHERE sent_at IS NOT NULL
), base AS (
    SELECT feature, 1 - count(finite_value) / count(*) AS base_missing_share,
        avg(finite_value) AS base_mean, nullif(stddev_samp(finite_value), 0) AS spread
    FROM {{application_figures}} SEMI JOIN {{labelled_applicants}} USING (sk_id_curr)
    GROUP BY feature
)
SELECT sent_date, feature, count(*) AS requests,
    1 - count(finite_value) / count(*) AS missing_share,
    avg(finite_value) AS mean_value, base_missing_share, base_mean,
    (avg(finite_value) - base_mean) / spread AS shift
FROM sent LEFT JOIN base USING (feature)
GROUP BY sent_date, feature, base_missing_share, base_mean, spread
