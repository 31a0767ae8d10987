SELECT table_name, 'id_municipio' AS column_name, id_municipio AS orphan_value,
    count(*) AS row_count, NOT regexp_full_match(id_municipio, '[0-9]{7}') AS is_malformed
FROM raw_rows ANTI JOIN diretorio_municipio USING (id_municipio)
WHERE id_municipio IS NOT NULL
GROUP BY table_name, id_municipio
UNION ALL
SELECT table_name, 'sigla_uf', sigla_uf, count(*), NOT regexp_full_match(sigla_uf, '[A-Z]{2}')
FROM raw_rows ANTI JOIN diretorio_municipio USING (sigla_uf)
WHERE sigla_uf IS NOT NULL
GROUP BY table_name, sigla_uf
