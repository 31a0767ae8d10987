WITH parsed AS (
    SELECT ano, id_municipio, rede,
        TRY_CAST(regexp_extract(serie, '^[\pZ\t-\r\x85]*([+-]?\d+)[\pZ\t-\r\x85]*$', 1)
            AS BIGINT) AS serie,
        TRY_CAST(regexp_extract(COLUMNS('^((taxa|media|proporcao)_.*)$'),
            '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1
        ) AS DOUBLE) AS "\1"
    FROM municipio
)
SELECT ano, id_municipio, serie, rede,
    nullif(nullif(COLUMNS('^((taxa|media|proporcao)_.*)$'), 'inf'::DOUBLE), '-inf'::DOUBLE) AS "\1"
FROM parsed
