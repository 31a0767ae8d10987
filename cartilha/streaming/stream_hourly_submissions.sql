WITH parsed AS (
    SELECT sent, id_municipio, copies,
        (TRY_CAST(regexp_extract(COLUMNS('^(presenca|preenchimento_caderno|alfabetizado)$'),
            '^[\pZ\t-\r\x85]*([+-]?\d+)[\pZ\t-\r\x85]*$', 1) AS BIGINT) = 1) IS TRUE AS "\1",
        TRY_CAST(regexp_extract(proficiencia,
            '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1
        ) AS DOUBLE) AS score
    FROM (SELECT *, count(*) AS copies FROM timed_submissions GROUP BY ALL)
)
SELECT date_trunc('hour', sent) AS hour_start, sigla_uf,
    sum(copies)::BIGINT AS deliveries,
    count(*) AS events,
    count(*) FILTER (presenca AND preenchimento_caderno) AS valid_events,
    count(*) FILTER (isfinite(score) AND (score >= 743) <> alfabetizado) AS diverging_events
FROM parsed LEFT JOIN silver_directory USING (id_municipio)
GROUP BY ALL
