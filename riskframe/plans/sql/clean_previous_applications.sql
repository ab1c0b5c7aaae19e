SELECT sk_id_prev, sk_id_curr, if(isnan(COLUMNS('^(days|app)_')), NULL, COLUMNS('^(days|app)_'))
FROM (
    SELECT sk_id_prev, sk_id_curr,
        nullif(COLUMNS('^days_(first|last|termination)'), 365243),
        if(amt_credit = 0, amt_application * 'inf'::DOUBLE, amt_application / amt_credit)
            AS app_credit_perc
    FROM previous_applications
)
