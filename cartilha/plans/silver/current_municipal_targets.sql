SELECT DISTINCT ON (id_municipio, rede, ano_meta)
    id_municipio, rede, ano_meta, ano_referencia, meta_alfabetizacao
FROM silver_municipal_targets
ORDER BY ano_referencia DESC NULLS LAST, meta_alfabetizacao DESC
