SELECT * EXCLUDE (origin, preference), count(*) OVER (PARTITION BY id_aluno, ano) AS deliveries
FROM typed_pupil_rows
WHERE origin = 'stream'
QUALIFY row_number() OVER (PARTITION BY id_aluno, ano ORDER BY preference, ts_submissao) = 1
