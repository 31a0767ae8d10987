SELECT id_municipio, ano_meta, indicador_2024, variacao_pontos, meta_alfabetizacao,
    (meta_alfabetizacao - indicador_2024) / (ano_meta - 2024) AS required_gain,
    round(least(100, greatest(0, indicador_2024 + (ano_meta - 2024) * variacao_pontos)), 2)
        AS projected,
    projected >= meta_alfabetizacao AS on_track
FROM gold_indicator_evolution JOIN current_municipal_targets USING (id_municipio)
WHERE rede = '3' AND ano_meta BETWEEN 2025 AND 2030
