SELECT * EXCLUDE (ts_submissao, preference),
    bool_or(origin = 'batch') OVER (PARTITION BY id_aluno, ano) AS in_batch,
    bool_or(origin = 'stream') OVER (PARTITION BY id_aluno, ano) AS in_stream
FROM typed_pupil_rows
WHERE origin IN ('batch', 'stream')
QUALIFY row_number() OVER (PARTITION BY id_aluno, ano ORDER BY preference, origin) = 1
