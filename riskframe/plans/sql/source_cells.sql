-- One row per cell of the source tables: as text, and as a number where it is one.
SELECT *, cell IS NULL OR (source_type != 'string' AND number IS NULL) AS is_missing
FROM (
    SELECT *, if(source_type = 'string', NULL, nullif(TRY_CAST(cell AS DOUBLE), 'nan')) AS number
    FROM (
        SELECT 'applications' AS table_name, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM applications)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'bureau' AS table_name, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'bureau_balance' AS table_name, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_balance)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'previous_applications' AS table_name, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM previous_applications)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'pos_cash_balance' AS table_name, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_cash_balance)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'installments_payments' AS table_name, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM installments_payments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'credit_card_balance' AS table_name, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_card_balance)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    )
    JOIN {{source_columns}} USING (table_name, column_name)
)
