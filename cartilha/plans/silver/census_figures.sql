WITH parsed AS (
    SELECT DISTINCT id_municipio,
        TRY_CAST(regexp_extract(COLUMNS('^((renda|alfabetizacao|taxa)_.*)$'),
            '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1
        ) AS DOUBLE) AS "\1"
    FROM socioeconomico_municipio
)
SELECT id_municipio,
    nullif(nullif(COLUMNS('^((renda|alfabetizacao|taxa)_.*)$'), 'inf'::DOUBLE), '-inf'::DOUBLE)
        AS "\1"
FROM parsed
