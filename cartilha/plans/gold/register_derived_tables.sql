SELECT 'silver.' || table_name AS table_name, row_count, column_count FROM silver_full_build
UNION ALL
SELECT 'gold.' || table_name, row_count, column_count FROM gold_full_build
