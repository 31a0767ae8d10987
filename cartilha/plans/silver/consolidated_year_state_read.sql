SELECT ano, id_municipio, nome_municipio, indicador_alfabetizacao, taxa_alfabetizacao, ano_meta,
    meta_alfabetizacao, meta_uf, meta_brasil, diferenca_meta
FROM silver_consolidated
WHERE ano = 2024 AND sigla_uf = 'AC' AND rede = '3'
