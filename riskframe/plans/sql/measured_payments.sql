-- Stored NaN is found with isnan, as DuckDB folds "= NaN" away by a file's minimum and maximum.
SELECT * EXCLUDE (paid, shortfall, delay),
    if(isnan(paid), NULL, paid) AS payment_perc,
    if(isnan(shortfall), NULL, shortfall) AS payment_diff,
    if(NOT isnan(delay) AND delay > 0, delay, 0) AS dpd,
    if(NOT isnan(delay) AND delay < 0, -delay, 0) AS dbd
FROM (
    SELECT *,
        if(amt_instalment = 0, amt_payment * 'inf'::DOUBLE, amt_payment / amt_instalment) AS paid,
        amt_instalment - amt_payment AS shortfall,
        days_entry_payment - days_instalment AS delay
    FROM installments_payments
)
