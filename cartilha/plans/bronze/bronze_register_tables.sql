SELECT t.table_name, t.table_name <> 'diretorio_municipio' AS is_partitioned,
    count(r.table_name) AS row_count, min(ano) AS first_year, max(ano) AS last_year
FROM (SELECT DISTINCT table_name FROM raw_columns) t
LEFT JOIN raw_rows r ON r.table_name = t.table_name
GROUP BY t.table_name
