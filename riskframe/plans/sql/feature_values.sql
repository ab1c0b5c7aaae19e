-- Every non-category value of the feature table, one row per applicant and column.
WITH known (sk_id_curr, column_name, column_value) AS (
    SELECT sk_id_curr, 'target', target::DOUBLE FROM applications
    UNION ALL
    SELECT sk_id_curr, feature, value FROM {{application_figures}}
    UNION ALL
    SELECT sk_id_curr, prefix || '_' || name, value
    FROM (
        SELECT sk_id_curr, prefix, COLUMNS(* EXCLUDE (sk_id_curr, prefix))::DOUBLE
        FROM {{bureau_features}}
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sk_id_curr, prefix))))
    UNION ALL
    SELECT sk_id_curr, prefix || '_' || name, value
    FROM (
        SELECT sk_id_curr, prefix, COLUMNS(* EXCLUDE (sk_id_curr, prefix))::DOUBLE
        FROM {{previous_features}}
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sk_id_curr, prefix))))
    UNION ALL
    SELECT sk_id_curr, name, value
    FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE FROM {{pos_cash_features}})
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
    UNION ALL
    SELECT sk_id_curr, name, value
    FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE FROM {{installment_features}})
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
    UNION ALL
    SELECT sk_id_curr, name, value
    FROM (SELECT sk_id_curr, COLUMNS(* EXCLUDE (sk_id_curr))::DOUBLE FROM {{credit_card_features}})
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sk_id_curr))))
)
SELECT *
FROM (
    SELECT sk_id_curr, unnest((SELECT list(DISTINCT column_name) FROM known)) AS column_name
    FROM {{eligible_applicants}}
)
LEFT JOIN known USING (sk_id_curr, column_name)
