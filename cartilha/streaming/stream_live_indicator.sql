WITH live AS (
    SELECT ano, id_municipio, rede, count(*) AS qtd_alunos,
        round(100 * sum(if(registro_valido AND proficiencia >= 743, peso_aluno, 0))
            / nullif(sum(if(registro_valido, peso_aluno, 0)), 0), 2) AS indicador_alfabetizacao
    FROM stream_best_row_per_pupil
    GROUP BY ano, id_municipio, rede
)
SELECT live.*, meta_alfabetizacao, indicador_alfabetizacao < meta_alfabetizacao AS below_target
FROM live
LEFT JOIN current_municipal_targets t
    ON t.ano_meta = live.ano AND t.id_municipio = live.id_municipio AND t.rede = live.rede
