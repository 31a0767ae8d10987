SELECT ano_referencia, id_municipio, rede, taxa_alfabetizacao, nivel_alfabetizacao,
    percentual_participacao, ano_meta, meta_alfabetizacao
FROM target_cells
WHERE target_level = 'municipal'
