SELECT * EXCLUDE (ts_submissao, origin, preference)
FROM typed_pupil_rows
WHERE origin = 'batch'
QUALIFY row_number() OVER (PARTITION BY id_aluno, ano ORDER BY preference) = 1
