WITH kept AS (
    SELECT * FROM typed_pupil_rows
    QUALIFY row_number() OVER (PARTITION BY id_aluno, ano ORDER BY preference, origin) = 1
)
SELECT ano, id_municipio, rede,
    count(*) AS qtd_alunos,
    sum(if(registro_valido, peso_aluno, 0)) AS peso_total,
    sum(if(registro_valido AND proficiencia >= 743, peso_aluno, 0)) AS peso_alfabetizados,
    round(100 * peso_alfabetizados / nullif(peso_total, 0), 2) AS indicador_alfabetizacao,
    count(*) FILTER (origin <> 'batch') AS streamed_pupils
FROM kept
GROUP BY ano, id_municipio, rede
