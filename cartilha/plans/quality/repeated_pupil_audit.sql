WITH repeats AS (
    SELECT ano, id_aluno, count(*) AS row_count, count(DISTINCT a) AS versions
    FROM alunos a
    GROUP BY ano, id_aluno
    HAVING count(*) > 1
)
SELECT r.*,
    max(proficiencia) AS kept_score,
    min(proficiencia) AS lowest_score,
    count(DISTINCT id_escola) AS schools,
    count(DISTINCT id_municipio) AS municipalities,
    count(DISTINCT alfabetizado_calculado) = 2 AS outcome_conflict
FROM repeats r
JOIN typed_pupil_rows t
    ON t.ano IS NOT DISTINCT FROM r.ano AND t.id_aluno IS NOT DISTINCT FROM r.id_aluno
WHERE origin = 'batch'
GROUP BY ALL
