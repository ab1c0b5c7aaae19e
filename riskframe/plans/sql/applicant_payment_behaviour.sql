SELECT sk_id_curr, target,
    instal_count AS payments,
    instal_num_instalment_version_nunique AS plan_versions,
    instal_dpd_max AS max_days_late,
    instal_dpd_mean AS mean_days_late,
    instal_dbd_mean AS mean_days_early,
    instal_payment_perc_mean AS mean_paid_share,
    instal_payment_diff_sum AS shortfall_sum
FROM {{eligible_applicants}} LEFT JOIN {{installment_features}} USING (sk_id_curr)
