WITH items AS (
    SELECT sk_id_curr, credit_active,
        if(isnan(COLUMNS('^(days_|credit_day_|cnt_|amt_|months_)')), NULL,
            COLUMNS('^(days_|credit_day_|cnt_|amt_|months_)'))::DOUBLE
    FROM bureau
    JOIN (SELECT * EXCLUDE (sk_id_curr, credit_active) FROM {{bureau_loan_summary}})
        USING (sk_id_bureau)
), segments AS (
    SELECT 'buro' AS prefix, * FROM items
    UNION ALL
    SELECT lower(credit_active), * FROM items WHERE credit_active IN ('Active', 'Closed')
), statistics AS (
    SELECT sk_id_curr, prefix,
        min(days_credit) AS days_credit_min,
        max(days_credit) AS days_credit_max,
        nullif(avg(days_credit), 'nan') AS days_credit_mean,
        if(bool_or(isinf(days_credit)), NULL,
            var_samp(days_credit) FILTER (isfinite(days_credit))) AS days_credit_var,
        min(days_credit_enddate) AS days_credit_enddate_min,
        max(days_credit_enddate) AS days_credit_enddate_max,
        nullif(avg(days_credit_enddate), 'nan') AS days_credit_enddate_mean,
        nullif(avg(days_credit_update), 'nan') AS days_credit_update_mean,
        max(credit_day_overdue) AS credit_day_overdue_max,
        nullif(avg(credit_day_overdue), 'nan') AS credit_day_overdue_mean,
        nullif(avg(amt_credit_max_overdue), 'nan') AS amt_credit_max_overdue_mean,
        max(amt_credit_sum) AS amt_credit_sum_max,
        nullif(avg(amt_credit_sum), 'nan') AS amt_credit_sum_mean,
        nullif(coalesce(sum(amt_credit_sum), 0), 'nan') AS amt_credit_sum_sum,
        max(amt_credit_sum_debt) AS amt_credit_sum_debt_max,
        nullif(avg(amt_credit_sum_debt), 'nan') AS amt_credit_sum_debt_mean,
        nullif(coalesce(sum(amt_credit_sum_debt), 0), 'nan') AS amt_credit_sum_debt_sum,
        nullif(avg(amt_credit_sum_overdue), 'nan') AS amt_credit_sum_overdue_mean,
        nullif(avg(amt_credit_sum_limit), 'nan') AS amt_credit_sum_limit_mean,
        nullif(coalesce(sum(amt_credit_sum_limit), 0), 'nan') AS amt_credit_sum_limit_sum,
        max(amt_annuity) AS amt_annuity_max,
        nullif(avg(amt_annuity), 'nan') AS amt_annuity_mean,
        nullif(coalesce(sum(cnt_credit_prolong), 0), 'nan') AS cnt_credit_prolong_sum,
        min(months_balance_min) AS months_balance_min_min,
        max(months_balance_max) AS months_balance_max_max,
        nullif(avg(months_balance_size), 'nan') AS months_balance_size_mean,
        nullif(coalesce(sum(months_balance_size), 0), 'nan') AS months_balance_size_sum
    FROM segments
    GROUP BY sk_id_curr, prefix
)
SELECT *
FROM (SELECT DISTINCT sk_id_curr, unnest(['buro', 'active', 'closed']) AS prefix FROM items)
LEFT JOIN statistics USING (sk_id_curr, prefix)
