SELECT table_name, column_name,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        ELSE lower(data_type) END AS source_type
FROM information_schema.columns
WHERE table_name IN ('applications', 'bureau', 'bureau_balance', 'previous_applications',
    'pos_cash_balance', 'installments_payments', 'credit_card_balance')
