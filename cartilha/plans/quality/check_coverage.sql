WITH flags AS (
    SELECT y.ano, d.sigla_uf,
        EXISTS (FROM alunos a WHERE a.ano = y.ano AND a.id_municipio = d.id_municipio) AS pupils,
        EXISTS (FROM municipio m WHERE m.ano = y.ano AND m.id_municipio = d.id_municipio) AS results
    FROM silver_directory d,
        unnest((SELECT list(ano) FROM (SELECT ano FROM alunos UNION SELECT ano FROM municipio)))
        AS y(ano)
    WHERE y.ano IS NOT NULL
)
SELECT ano, sigla_uf,
    count(*) AS listed,
    count(*) FILTER (pupils) AS with_pupils,
    count(*) FILTER (results) AS with_results,
    count(*) FILTER (NOT pupils AND NOT results) AS with_neither,
    100 * with_pupils / listed AS pupil_coverage
FROM flags
GROUP BY ano, sigla_uf
