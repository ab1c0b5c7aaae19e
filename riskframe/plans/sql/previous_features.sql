WITH items AS (
    SELECT sk_id_curr, name_contract_status AS status,
        if(isnan(COLUMNS('^(amt_|app_|hour_|rate_|days_|cnt_)')), NULL,
            COLUMNS('^(amt_|app_|hour_|rate_|days_|cnt_)'))::DOUBLE
    FROM previous_applications
    JOIN (SELECT sk_id_prev, app_credit_perc FROM {{clean_previous_applications}})
        USING (sk_id_prev)
), segments AS (
    SELECT 'prev' AS prefix, * FROM items
    UNION ALL
    SELECT lower(status), * FROM items WHERE status IN ('Approved', 'Refused')
), statistics AS (
    SELECT sk_id_curr, prefix,
        min(amt_annuity) AS amt_annuity_min,
        max(amt_annuity) AS amt_annuity_max,
        nullif(avg(amt_annuity), 'nan') AS amt_annuity_mean,
        min(amt_application) AS amt_application_min,
        max(amt_application) AS amt_application_max,
        nullif(avg(amt_application), 'nan') AS amt_application_mean,
        min(amt_credit) AS amt_credit_min,
        max(amt_credit) AS amt_credit_max,
        nullif(avg(amt_credit), 'nan') AS amt_credit_mean,
        min(app_credit_perc) AS app_credit_perc_min,
        max(app_credit_perc) AS app_credit_perc_max,
        nullif(avg(app_credit_perc), 'nan') AS app_credit_perc_mean,
        if(bool_or(isinf(app_credit_perc)), NULL,
            var_samp(app_credit_perc) FILTER (isfinite(app_credit_perc))) AS app_credit_perc_var,
        min(amt_down_payment) AS amt_down_payment_min,
        max(amt_down_payment) AS amt_down_payment_max,
        nullif(avg(amt_down_payment), 'nan') AS amt_down_payment_mean,
        min(amt_goods_price) AS amt_goods_price_min,
        max(amt_goods_price) AS amt_goods_price_max,
        nullif(avg(amt_goods_price), 'nan') AS amt_goods_price_mean,
        min(hour_appr_process_start) AS hour_appr_process_start_min,
        max(hour_appr_process_start) AS hour_appr_process_start_max,
        nullif(avg(hour_appr_process_start), 'nan') AS hour_appr_process_start_mean,
        min(rate_down_payment) AS rate_down_payment_min,
        max(rate_down_payment) AS rate_down_payment_max,
        nullif(avg(rate_down_payment), 'nan') AS rate_down_payment_mean,
        min(days_decision) AS days_decision_min,
        max(days_decision) AS days_decision_max,
        nullif(avg(days_decision), 'nan') AS days_decision_mean,
        nullif(avg(cnt_payment), 'nan') AS cnt_payment_mean,
        nullif(coalesce(sum(cnt_payment), 0), 'nan') AS cnt_payment_sum
    FROM segments
    GROUP BY sk_id_curr, prefix
)
SELECT *
FROM (SELECT DISTINCT sk_id_curr, unnest(['prev', 'approved', 'refused']) AS prefix FROM items)
LEFT JOIN statistics USING (sk_id_curr, prefix)
