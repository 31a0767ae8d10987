-- The streamed rows whose time of submission is readable.
SELECT *, TRY_CAST(ts_submissao AS TIMESTAMP) AS sent
FROM alunos_streaming
WHERE regexp_full_match(ts_submissao, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND ts_submissao NOT LIKE '0000%' AND sent IS NOT NULL
