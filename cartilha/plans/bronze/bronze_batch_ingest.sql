SELECT table_name AS source_name, ano, count(*) AS row_count, column_count
FROM raw_rows
JOIN (SELECT table_name, count(*) AS column_count FROM raw_columns GROUP BY ALL) USING (table_name)
WHERE table_name <> 'alunos_streaming'
GROUP BY ALL
