SELECT ano, sigla_uf, alfabetizado_original, alfabetizado_calculado,
    count(*) AS pupils,
    min(proficiencia) AS lowest_score,
    max(proficiencia) AS highest_score,
    coalesce(alfabetizado_original <> alfabetizado_calculado, false) AS diverges
FROM placed_pupils
GROUP BY ano, sigla_uf, alfabetizado_original, alfabetizado_calculado
