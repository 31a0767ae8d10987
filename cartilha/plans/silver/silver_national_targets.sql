SELECT ano_referencia, rede, taxa_alfabetizacao, percentual_participacao, ano_meta,
    meta_alfabetizacao
FROM target_cells
WHERE target_level = 'national'
