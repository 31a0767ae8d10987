WITH counts AS (
    SELECT table_name, ano, count(*) AS row_count
    FROM raw_rows
    WHERE table_name <> 'diretorio_municipio'
    GROUP BY table_name, ano
)
SELECT c.table_name, c.ano, c.row_count,
    previous.row_count AS previous_count,
    coalesce(c.ano BETWEEN 2020 AND 2029, false) AS in_range,
    CASE WHEN c.table_name = 'municipio' THEN
        CASE c.ano WHEN 2023 THEN 11547 WHEN 2024 THEN 12448 END
    END::BIGINT AS expected_count,
    c.row_count = expected_count AS passed
FROM counts c
LEFT JOIN counts previous ON previous.table_name = c.table_name AND previous.ano = c.ano - 1
ORDER BY c.table_name, c.ano NULLS LAST
