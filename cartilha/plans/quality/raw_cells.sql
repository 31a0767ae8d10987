-- Every non-null value of the pupil and result tables, as text.
SELECT table_name, column_name, raw_value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_rows)
UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
WHERE table_name IN ('alunos', 'alunos_streaming', 'municipio', 'uf')
