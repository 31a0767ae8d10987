-- Every raw pupil row of every origin, typed. The lowest `preference` of a pupil and year is kept.
WITH pooled AS (
    SELECT *, 'batch' AS origin FROM alunos
    UNION ALL BY NAME SELECT *, 'stream' AS origin FROM alunos_streaming
    UNION ALL BY NAME SELECT *, 'topic' AS origin FROM stream_land_submissions
), parsed AS (
    SELECT *,
        TRY_CAST(regexp_extract(COLUMNS('^(presenca|preenchimento_caderno|alfabetizado)$'),
            '^[\pZ\t-\r\x85]*([+-]?\d+)[\pZ\t-\r\x85]*$', 1) AS BIGINT) = 1 AS "is_\1",
        TRY_CAST(regexp_extract(COLUMNS('^(proficiencia|peso_aluno)$'),
            '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1
        ) AS DOUBLE) AS "read_\1"
    FROM pooled
), finite AS (
    SELECT *,
        CASE WHEN isfinite(read_proficiencia) THEN read_proficiencia END AS score,
        CASE WHEN isfinite(read_peso_aluno) THEN read_peso_aluno END AS weight
    FROM parsed
)
SELECT ano, id_municipio, id_escola, id_aluno, serie, rede,
    is_presenca AS presenca,
    is_preenchimento_caderno AS preenchimento_caderno,
    coalesce(is_alfabetizado, false) AS alfabetizado_original,
    score AS proficiencia,
    score >= 743 AS alfabetizado_calculado,
    weight AS peso_aluno,
    is_presenca AND is_preenchimento_caderno AS registro_valido,
    ts_submissao, origin,
    struct_pack(
        worse := -score, f.id_municipio, f.id_escola, f.rede, f.presenca,
        f.preenchimento_caderno, f.alfabetizado, f.peso_aluno, f.serie
    ) AS preference
FROM finite f
