WITH roster AS (
    SELECT ano, id_aluno, id_municipio,
        EXISTS (FROM alunos_streaming s WHERE s.ano = p.ano AND s.id_aluno = p.id_aluno) AS came
    FROM silver_pupils p
    WHERE id_aluno IS NOT NULL AND ano IS NOT NULL AND id_municipio IS NOT NULL
), strangers AS (
    SELECT ano, id_municipio, count(DISTINCT id_aluno) AS unknown_pupils
    FROM alunos_streaming ANTI JOIN roster USING (ano, id_aluno)
    GROUP BY ano, id_municipio
)
SELECT ano, id_municipio,
    count(*) AS expected,
    count(*) FILTER (came) AS received,
    100 * received / expected AS progress,
    coalesce(unknown_pupils, 0) AS unexpected
FROM roster LEFT JOIN strangers USING (ano, id_municipio)
GROUP BY ano, id_municipio, unknown_pupils
HAVING received > 0
