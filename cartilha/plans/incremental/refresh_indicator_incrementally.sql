WITH histories AS (
    SELECT kept.*, true AS was_there, changed.change_type IS NULL AS is_there
    FROM silver_pupils kept
    LEFT JOIN upsert_streamed_pupils changed
        ON kept.ano IS NOT DISTINCT FROM changed.ano
        AND kept.id_aluno IS NOT DISTINCT FROM changed.id_aluno
    UNION ALL BY NAME
    SELECT *, false AS was_there, true AS is_there FROM upsert_streamed_pupils
), weights AS (
    SELECT *, if(registro_valido, peso_aluno, 0) AS total,
        if(registro_valido AND proficiencia >= 743, peso_aluno, 0) AS literate
    FROM histories
)
SELECT ano, id_municipio, rede,
    count(*) FILTER (was_there) AS pupils_before,
    count(*) FILTER (is_there) AS pupils_after,
    round(100 * sum(literate) FILTER (was_there) / nullif(sum(total) FILTER (was_there), 0), 2)
        AS rate_before,
    round(100 * sum(literate) FILTER (is_there) / nullif(sum(total) FILTER (is_there), 0), 2)
        AS rate_after
FROM weights
GROUP BY ano, id_municipio, rede
HAVING bool_or(was_there <> is_there)
