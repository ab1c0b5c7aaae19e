SELECT sk_id_curr,
    min(months_balance) AS cc_months_balance_min,
    max(months_balance) AS cc_months_balance_max,
    nullif(avg(months_balance), 'nan') AS cc_months_balance_mean,
    nullif(coalesce(sum(months_balance), 0), 'nan') AS cc_months_balance_sum,
    if(bool_or(isinf(months_balance)), NULL,
        var_samp(months_balance) FILTER (isfinite(months_balance))) AS cc_months_balance_var,
    min(amt_balance) AS cc_amt_balance_min,
    max(amt_balance) AS cc_amt_balance_max,
    nullif(avg(amt_balance), 'nan') AS cc_amt_balance_mean,
    nullif(coalesce(sum(amt_balance), 0), 'nan') AS cc_amt_balance_sum,
    if(bool_or(isinf(amt_balance)), NULL,
        var_samp(amt_balance) FILTER (isfinite(amt_balance))) AS cc_amt_balance_var,
    min(amt_credit_limit) AS cc_amt_credit_limit_min,
    max(amt_credit_limit) AS cc_amt_credit_limit_max,
    nullif(avg(amt_credit_limit), 'nan') AS cc_amt_credit_limit_mean,
    nullif(coalesce(sum(amt_credit_limit), 0), 'nan') AS cc_amt_credit_limit_sum,
    if(bool_or(isinf(amt_credit_limit)), NULL,
        var_samp(amt_credit_limit) FILTER (isfinite(amt_credit_limit))) AS cc_amt_credit_limit_var,
    min(amt_drawings_atm) AS cc_amt_drawings_atm_min,
    max(amt_drawings_atm) AS cc_amt_drawings_atm_max,
    nullif(avg(amt_drawings_atm), 'nan') AS cc_amt_drawings_atm_mean,
    nullif(coalesce(sum(amt_drawings_atm), 0), 'nan') AS cc_amt_drawings_atm_sum,
    if(bool_or(isinf(amt_drawings_atm)), NULL,
        var_samp(amt_drawings_atm) FILTER (isfinite(amt_drawings_atm))) AS cc_amt_drawings_atm_var,
    min(amt_drawings_shop) AS cc_amt_drawings_shop_min,
    max(amt_drawings_shop) AS cc_amt_drawings_shop_max,
    nullif(avg(amt_drawings_shop), 'nan') AS cc_amt_drawings_shop_mean,
    nullif(coalesce(sum(amt_drawings_shop), 0), 'nan') AS cc_amt_drawings_shop_sum,
    if(bool_or(isinf(amt_drawings_shop)), NULL,
        var_samp(amt_drawings_shop) FILTER (isfinite(amt_drawings_shop)))
        AS cc_amt_drawings_shop_var,
    min(amt_min_payment) AS cc_amt_min_payment_min,
    max(amt_min_payment) AS cc_amt_min_payment_max,
    nullif(avg(amt_min_payment), 'nan') AS cc_amt_min_payment_mean,
    nullif(coalesce(sum(amt_min_payment), 0), 'nan') AS cc_amt_min_payment_sum,
    if(bool_or(isinf(amt_min_payment)), NULL,
        var_samp(amt_min_payment) FILTER (isfinite(amt_min_payment))) AS cc_amt_min_payment_var,
    min(amt_payment_total) AS cc_amt_payment_total_min,
    max(amt_payment_total) AS cc_amt_payment_total_max,
    nullif(avg(amt_payment_total), 'nan') AS cc_amt_payment_total_mean,
    nullif(coalesce(sum(amt_payment_total), 0), 'nan') AS cc_amt_payment_total_sum,
    if(bool_or(isinf(amt_payment_total)), NULL,
        var_samp(amt_payment_total) FILTER (isfinite(amt_payment_total)))
        AS cc_amt_payment_total_var,
    min(cnt_drawings) AS cc_cnt_drawings_min,
    max(cnt_drawings) AS cc_cnt_drawings_max,
    nullif(avg(cnt_drawings), 'nan') AS cc_cnt_drawings_mean,
    nullif(coalesce(sum(cnt_drawings), 0), 'nan') AS cc_cnt_drawings_sum,
    if(bool_or(isinf(cnt_drawings)), NULL,
        var_samp(cnt_drawings) FILTER (isfinite(cnt_drawings))) AS cc_cnt_drawings_var,
    min(sk_dpd) AS cc_sk_dpd_min,
    max(sk_dpd) AS cc_sk_dpd_max,
    nullif(avg(sk_dpd), 'nan') AS cc_sk_dpd_mean,
    nullif(coalesce(sum(sk_dpd), 0), 'nan') AS cc_sk_dpd_sum,
    if(bool_or(isinf(sk_dpd)), NULL,
        var_samp(sk_dpd) FILTER (isfinite(sk_dpd))) AS cc_sk_dpd_var,
    min(sk_dpd_def) AS cc_sk_dpd_def_min,
    max(sk_dpd_def) AS cc_sk_dpd_def_max,
    nullif(avg(sk_dpd_def), 'nan') AS cc_sk_dpd_def_mean,
    nullif(coalesce(sum(sk_dpd_def), 0), 'nan') AS cc_sk_dpd_def_sum,
    if(bool_or(isinf(sk_dpd_def)), NULL,
        var_samp(sk_dpd_def) FILTER (isfinite(sk_dpd_def))) AS cc_sk_dpd_def_var,
    count(*) AS cc_count
FROM (
    SELECT sk_id_curr,
        if(isnan(COLUMNS(* EXCLUDE (sk_id_curr, name_contract_status))), NULL,
            COLUMNS(* EXCLUDE (sk_id_curr, name_contract_status)))::DOUBLE
    FROM credit_card_balance
)
GROUP BY sk_id_curr
