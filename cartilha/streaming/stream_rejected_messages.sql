SELECT id_mensagem, if(payload IS NULL, 'not_an_object', 'bad_year') AS reason, uf, ts_publicacao,
    dados, count(*) AS deliveries
FROM read_messages
WHERE payload_year IS NULL
GROUP BY ALL
