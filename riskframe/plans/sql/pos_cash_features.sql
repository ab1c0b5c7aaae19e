SELECT sk_id_curr,
    max(months_balance) AS pos_months_balance_max,
    nullif(avg(months_balance), 'nan') AS pos_months_balance_mean,
    count(*) AS pos_months_balance_size,
    max(sk_dpd) AS pos_sk_dpd_max,
    nullif(avg(sk_dpd), 'nan') AS pos_sk_dpd_mean,
    max(sk_dpd_def) AS pos_sk_dpd_def_max,
    nullif(avg(sk_dpd_def), 'nan') AS pos_sk_dpd_def_mean,
    count(*) AS pos_count
FROM (
    SELECT sk_id_curr,
        if(isnan(COLUMNS(* EXCLUDE (sk_id_curr, name_contract_status))), NULL,
            COLUMNS(* EXCLUDE (sk_id_curr, name_contract_status)))::DOUBLE
    FROM pos_cash_balance
)
GROUP BY sk_id_curr
