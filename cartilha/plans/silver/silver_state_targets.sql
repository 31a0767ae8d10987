SELECT ano_referencia, sigla_uf, rede, taxa_alfabetizacao, percentual_participacao, ano_meta,
    meta_alfabetizacao
FROM target_cells
WHERE target_level = 'state'
