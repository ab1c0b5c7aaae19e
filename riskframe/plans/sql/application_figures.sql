-- One row per applicant and numeric feature; NaN is null.
SELECT sk_id_curr, feature,
    if(isnan(stored), NULL, stored) AS value,
    if(isfinite(stored), stored, NULL) AS finite_value
FROM (
    SELECT sk_id_curr,
        COLUMNS('^(cnt_|amt_|days_|own_|region_|flag_mobile|flag_email|ext_|home_)')::DOUBLE
    FROM applications
)
UNPIVOT INCLUDE NULLS (stored FOR feature IN (COLUMNS(* EXCLUDE sk_id_curr)))
