SELECT table_name, column_name,
    count(DISTINCT raw_value) AS distinct_values,
    distinct_values = 1 AS is_constant,
    CASE WHEN distinct_values = 1 THEN min(raw_value) END AS only_value
FROM raw_columns LEFT JOIN raw_cells USING (table_name, column_name)
WHERE table_name IN ('alunos', 'alunos_streaming', 'municipio', 'uf')
GROUP BY table_name, column_name
