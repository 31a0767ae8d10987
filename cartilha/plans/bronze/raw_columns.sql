-- The columns that each of the eight raw tables has.
SELECT 'alunos' AS table_name, column_name FROM (DESCRIBE alunos)
UNION ALL SELECT 'alunos_streaming', column_name FROM (DESCRIBE alunos_streaming)
UNION ALL SELECT 'diretorio_municipio', column_name FROM (DESCRIBE diretorio_municipio)
UNION ALL SELECT 'meta_alfabetizacao_brasil', column_name FROM (DESCRIBE meta_alfabetizacao_brasil)
UNION ALL
SELECT 'meta_alfabetizacao_municipio', column_name FROM (DESCRIBE meta_alfabetizacao_municipio)
UNION ALL SELECT 'meta_alfabetizacao_uf', column_name FROM (DESCRIBE meta_alfabetizacao_uf)
UNION ALL SELECT 'municipio', column_name FROM (DESCRIBE municipio)
UNION ALL SELECT 'uf', column_name FROM (DESCRIBE uf)
