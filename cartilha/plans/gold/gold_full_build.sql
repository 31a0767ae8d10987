SELECT 'metas_resultados_municipio' AS table_name, count(*) AS row_count,
    10::BIGINT AS column_count, count(DISTINCT sigla_uf) AS states
FROM gold_targets_vs_results
UNION ALL
SELECT 'evolucao_indicador_municipio', count(*), 9, count(DISTINCT sigla_uf)
FROM gold_indicator_evolution
UNION ALL
SELECT 'resumo_uf', count(*), 7, count(DISTINCT sigla_uf) FROM gold_state_summary
