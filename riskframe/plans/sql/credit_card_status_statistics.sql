WITH months AS (
    SELECT sk_id_curr, coalesce(name_contract_status, 'nan') AS status FROM credit_card_balance
), statuses AS (
    SELECT status FROM months UNION SELECT 'nan'
), indicators AS (
    SELECT *, (status = category)::DOUBLE AS indicator
    FROM (SELECT *, unnest((SELECT list(status) FROM statuses)) AS category FROM months)
)
SELECT sk_id_curr, category,
    min(indicator) AS indicator_min,
    max(indicator) AS indicator_max,
    avg(indicator) AS indicator_mean,
    sum(indicator) AS indicator_sum,
    var_samp(indicator) AS indicator_var
FROM indicators
GROUP BY sk_id_curr, category
