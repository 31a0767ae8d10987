SELECT ano, sigla_uf,
    sum(copies)::BIGINT AS landed_rows,
    count(*) AS events,
    count(DISTINCT id_aluno) AS pupils,
    count(*) FILTER (copies > 1) AS redelivered_events,
    max(copies) AS most_copies,
    mean(copies) AS inflation
FROM (SELECT *, count(*) AS copies FROM alunos_streaming GROUP BY ALL)
LEFT JOIN silver_directory USING (id_municipio)
GROUP BY ano, sigla_uf
