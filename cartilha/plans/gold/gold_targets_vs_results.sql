SELECT ano, id_municipio, nome AS nome_municipio, sigla_uf, nome_uf, nome_regiao,
    indicador_alfabetizacao, meta_alfabetizacao,
    round(indicador_alfabetizacao - meta_alfabetizacao, 2) AS diferenca_meta,
    coalesce(indicador_alfabetizacao >= meta_alfabetizacao, false) AS atingiu_meta
FROM silver_indicator
JOIN (SELECT *, ano_meta AS ano FROM current_municipal_targets) USING (ano, id_municipio, rede)
LEFT JOIN silver_directory USING (id_municipio)
WHERE rede = '3'
