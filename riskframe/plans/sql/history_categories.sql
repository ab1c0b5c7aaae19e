-- One row per history row and text column. Balance rows take the applicant of their loan.
SELECT table_name, sk_id_curr, column_name, coalesce(value, 'nan') AS category
FROM (
    SELECT 'bureau' AS table_name, sk_id_curr, column_name, value
    FROM bureau
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (credit_active, credit_currency, credit_type))
    UNION ALL
    SELECT 'bureau_balance', sk_id_curr, 'status', status
    FROM bureau_balance JOIN bureau USING (sk_id_bureau)
    UNION ALL
    SELECT 'previous_applications', sk_id_curr, column_name, value
    FROM previous_applications
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        name_contract_type, name_contract_status, sales_channel, goods_category, refusal_reason))
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_curr, 'name_contract_status', name_contract_status
    FROM pos_cash_balance
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr, 'name_contract_status', name_contract_status
    FROM credit_card_balance
)
