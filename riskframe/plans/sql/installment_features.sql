SELECT sk_id_curr,
    count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
    max(dpd) AS instal_dpd_max,
    nullif(avg(dpd), 'nan') AS instal_dpd_mean,
    nullif(coalesce(sum(dpd), 0), 'nan') AS instal_dpd_sum,
    max(dbd) AS instal_dbd_max,
    nullif(avg(dbd), 'nan') AS instal_dbd_mean,
    nullif(coalesce(sum(dbd), 0), 'nan') AS instal_dbd_sum,
    max(payment_perc) AS instal_payment_perc_max,
    nullif(avg(payment_perc), 'nan') AS instal_payment_perc_mean,
    nullif(coalesce(sum(payment_perc), 0), 'nan') AS instal_payment_perc_sum,
    if(bool_or(isinf(payment_perc)), NULL,
        var_samp(payment_perc) FILTER (isfinite(payment_perc))) AS instal_payment_perc_var,
    max(payment_diff) AS instal_payment_diff_max,
    nullif(avg(payment_diff), 'nan') AS instal_payment_diff_mean,
    nullif(coalesce(sum(payment_diff), 0), 'nan') AS instal_payment_diff_sum,
    if(bool_or(isinf(payment_diff)), NULL,
        var_samp(payment_diff) FILTER (isfinite(payment_diff))) AS instal_payment_diff_var,
    max(amt_instalment) AS instal_amt_instalment_max,
    nullif(avg(amt_instalment), 'nan') AS instal_amt_instalment_mean,
    nullif(coalesce(sum(amt_instalment), 0), 'nan') AS instal_amt_instalment_sum,
    min(amt_payment) AS instal_amt_payment_min,
    max(amt_payment) AS instal_amt_payment_max,
    nullif(avg(amt_payment), 'nan') AS instal_amt_payment_mean,
    nullif(coalesce(sum(amt_payment), 0), 'nan') AS instal_amt_payment_sum,
    max(days_entry_payment) AS instal_days_entry_payment_max,
    nullif(avg(days_entry_payment), 'nan') AS instal_days_entry_payment_mean,
    nullif(coalesce(sum(days_entry_payment), 0), 'nan') AS instal_days_entry_payment_sum,
    count(*) AS instal_count
FROM (
    SELECT sk_id_curr,
        if(isnan(COLUMNS(* EXCLUDE (sk_id_curr))), NULL,
            COLUMNS(* EXCLUDE (sk_id_curr)))::DOUBLE
    FROM {{measured_payments}}
)
GROUP BY sk_id_curr
