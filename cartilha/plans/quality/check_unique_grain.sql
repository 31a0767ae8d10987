WITH per_key AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT r) AS versions
    FROM raw_rows r
    GROUP BY table_name, ano, CASE
        WHEN table_name IN ('alunos', 'alunos_streaming') THEN [id_aluno]
        WHEN table_name = 'diretorio_municipio' THEN [id_municipio]
        ELSE [id_municipio, sigla_uf, serie, rede]
    END
)
SELECT table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS key_count,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (versions > 1) AS conflicting_keys,
    repeated_keys = 0 AS passed
FROM (SELECT DISTINCT table_name FROM raw_columns) LEFT JOIN per_key USING (table_name)
GROUP BY table_name
