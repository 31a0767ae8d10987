WITH delays AS (
    SELECT DISTINCT id_mensagem, ts_publicacao::DATE AS publish_date, uf,
        payload ->> 'ts_submissao' AS sent,
        CASE WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND sent NOT LIKE '0000%'
            THEN date_diff('second', TRY_CAST(sent AS TIMESTAMP), ts_publicacao) END AS delay
    FROM read_messages
)
SELECT publish_date, uf,
    count(*) AS messages,
    count(*) - count(delay) AS untimed,
    count(*) FILTER (delay > 3600) AS late,
    count(*) FILTER (delay < 0) AS early,
    max(delay) AS longest_delay
FROM delays
GROUP BY publish_date, uf
