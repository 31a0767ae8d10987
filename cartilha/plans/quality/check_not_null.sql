WITH texts AS (
    SELECT table_name, ano::VARCHAR AS ano, id_municipio, id_aluno, sigla_uf, serie, rede,
        proficiencia, peso_aluno, taxa_alfabetizacao
    FROM raw_rows
), cells AS (
    SELECT *, true AS is_row
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name,
    count(is_row) AS row_count,
    count(is_row) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, '[\pZ\t-\r\x85]*')) AS blank_count,
    null_count = 0 AS passed
FROM raw_columns LEFT JOIN cells USING (table_name, column_name)
WHERE column_name IN ('ano', 'id_municipio', 'id_aluno', 'sigla_uf', 'serie', 'rede',
    'proficiencia', 'peso_aluno', 'taxa_alfabetizacao')
GROUP BY table_name, column_name
