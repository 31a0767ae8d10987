-- Each delivery with its payload, if that is one JSON object, and the payload's readable year.
SELECT *,
    TRY_CAST(regexp_extract(payload ->> 'ano', '^[\pZ\t-\r\x85]*([+-]?\d+)[\pZ\t-\r\x85]*$', 1)
        AS BIGINT) AS payload_year
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(dados AS JSON)) = 'OBJECT' THEN dados END AS payload
    FROM mensagens_alunos
)
