-- The published state results under standard codes, with grade and rate as numbers.
SELECT ano,
    upper(regexp_replace(sigla_uf, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS sigla_uf,
    rede,
    TRY_CAST(regexp_extract(serie, '^[\pZ\t-\r\x85]*([+-]?\d+)[\pZ\t-\r\x85]*$', 1)
        AS BIGINT) AS serie,
    nullif(nullif(TRY_CAST(regexp_extract(taxa_alfabetizacao,
        '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1
    ) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) AS taxa_alfabetizacao
FROM uf
