WITH findings AS (
    SELECT 'metas_resultados_municipio' AS table_name,
        count(*) AS total_registros,
        count(*) - count(indicador_alfabetizacao) AS indicador_nulo,
        count(*) - count(meta_alfabetizacao) AS meta_nula,
        count(*) - count(diferenca_meta) AS diferenca_nula,
        count(*) - count(nome_municipio) AS municipio_nulo,
        count(*) FILTER (occurrence = 2) AS duplicados
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ano, id_municipio) AS occurrence
        FROM gold_targets_vs_results
    )
    UNION ALL BY NAME
    SELECT 'evolucao_indicador_municipio' AS table_name,
        count(*) AS total_registros,
        count(*) - count(indicador_2023) AS indicador_2023_nulo,
        count(*) - count(indicador_2024) AS indicador_2024_nulo,
        count(*) - count(variacao_pontos) AS variacao_nula,
        count(*) - count(nome_municipio) AS municipio_nulo,
        count(*) FILTER (occurrence = 2) AS duplicados
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id_municipio) AS occurrence
        FROM gold_indicator_evolution
    )
)
SELECT * FROM findings UNPIVOT (amount FOR metric IN (COLUMNS(* EXCLUDE (table_name))))
