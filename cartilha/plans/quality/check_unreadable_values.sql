SELECT table_name, column_name, raw_value, count(*) AS row_count
FROM raw_cells
WHERE table_name <> 'uf' AND CASE
    WHEN column_name IN ('presenca', 'preenchimento_caderno', 'alfabetizado')
        OR (table_name = 'municipio' AND column_name = 'serie')
    THEN TRY_CAST(regexp_extract(raw_value, '^[\pZ\t-\r\x85]*([+-]?\d+)[\pZ\t-\r\x85]*$', 1)
        AS BIGINT) IS NULL
    WHEN regexp_matches(column_name, '^(proficiencia|peso_aluno|taxa_|media_|proporcao_)')
    THEN isfinite(TRY_CAST(regexp_extract(raw_value,
        '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1
    ) AS DOUBLE)) IS NOT TRUE
END
GROUP BY ALL
