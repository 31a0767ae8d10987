SELECT ano, sigla_uf,
    count(*) AS total_municipios,
    round(mean(indicador_alfabetizacao), 2) AS media_indicador,
    round(mean(meta_alfabetizacao), 2) AS media_meta,
    count(*) FILTER (atingiu_meta) AS municipios_atingiram_meta,
    round(100 * municipios_atingiram_meta / total_municipios, 2) AS percentual_atingiram_meta
FROM gold_targets_vs_results
GROUP BY ano, sigla_uf
