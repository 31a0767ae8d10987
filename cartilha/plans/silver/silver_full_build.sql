SELECT 'alunos_tratados' AS table_name, count(*) AS row_count, 13::BIGINT AS column_count
FROM silver_pupils
UNION ALL SELECT 'municipio_tratado', count(*), 15 FROM silver_municipal_results
UNION ALL SELECT 'uf_tratado', count(*), 4 FROM silver_states
UNION ALL SELECT 'indicador_municipio', count(*), 7 FROM silver_indicator
UNION ALL SELECT 'diretorio_municipio_tratado', count(*), 8 FROM silver_directory
UNION ALL SELECT 'meta_municipio_tratada', count(*), 8 FROM silver_municipal_targets
UNION ALL SELECT 'meta_brasil_tratada', count(*), 6 FROM silver_national_targets
UNION ALL SELECT 'meta_uf_tratada', count(*), 7 FROM silver_state_targets
UNION ALL SELECT 'controle_qualidade_ano', count(*), 7 FROM silver_quality_by_year
UNION ALL SELECT 'consolidado_municipio', count(*), 33 FROM silver_consolidated
