SELECT * EXCLUDE (id_mensagem, ts_publicacao) FROM accepted_deliveries
