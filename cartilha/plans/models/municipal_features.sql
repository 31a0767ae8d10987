WITH own AS (
    SELECT *,
        CASE WHEN registro_valido AND proficiencia IS NOT NULL AND peso_aluno > 0
            THEN peso_aluno END AS w,
        sum(w * proficiencia) OVER town / sum(w) OVER town AS centre
    FROM silver_pupils
    WHERE rede = '3'
    WINDOW town AS (PARTITION BY ano, id_municipio)
), moments AS (
    SELECT ano, id_municipio, rede,
        100 * count(*) FILTER (registro_valido) / count(*) AS participation,
        round(min(centre), 2) AS mean_score,
        round(sqrt(sum(w * pow(proficiencia - centre, 2)) / sum(w)), 2) AS score_spread
    FROM own
    GROUP BY ano, id_municipio, rede
)
SELECT i.ano, i.id_municipio, i.qtd_alunos, i.indicador_alfabetizacao, participation, mean_score,
    score_spread,
    previous.indicador_alfabetizacao AS previous_indicator,
    t.meta_alfabetizacao AS next_target,
    nome_regiao, capital_uf, amazonia_legal
FROM silver_indicator i
JOIN moments USING (ano, id_municipio, rede)
LEFT JOIN silver_indicator previous
    ON previous.ano = i.ano - 1 AND previous.id_municipio = i.id_municipio AND previous.rede = '3'
LEFT JOIN current_municipal_targets t
    ON t.ano_meta = i.ano + 1 AND t.id_municipio = i.id_municipio AND t.rede = '3'
LEFT JOIN silver_directory d ON d.id_municipio = i.id_municipio
