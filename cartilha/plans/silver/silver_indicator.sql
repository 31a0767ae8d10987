SELECT *, round(100 * peso_alfabetizados / nullif(peso_total, 0), 2) AS indicador_alfabetizacao
FROM (
    SELECT ano, id_municipio, rede, count(*) AS qtd_alunos, sum(peso_total) AS peso_total,
        sum(peso_alfabetizados) AS peso_alfabetizados
    FROM placed_pupils
    GROUP BY ano, id_municipio, rede
)
