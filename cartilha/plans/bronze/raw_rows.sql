-- The rows of all eight raw tables under their table's name; columns that a table lacks are null.
SELECT 'alunos' AS table_name, * FROM alunos
UNION ALL BY NAME SELECT 'alunos_streaming' AS table_name, * FROM alunos_streaming
UNION ALL BY NAME SELECT 'diretorio_municipio' AS table_name, * FROM diretorio_municipio
UNION ALL BY NAME SELECT 'meta_alfabetizacao_brasil' AS table_name, * FROM meta_alfabetizacao_brasil
UNION ALL BY NAME
SELECT 'meta_alfabetizacao_municipio' AS table_name, * FROM meta_alfabetizacao_municipio
UNION ALL BY NAME SELECT 'meta_alfabetizacao_uf' AS table_name, * FROM meta_alfabetizacao_uf
UNION ALL BY NAME SELECT 'municipio' AS table_name, * FROM municipio
UNION ALL BY NAME SELECT 'uf' AS table_name, * FROM uf
