-- The deliveries that can be landed, with the members of their payloads.
SELECT id_mensagem, ts_publicacao,
    payload_year AS ano,
    payload ->> 'id_municipio' AS id_municipio,
    payload ->> 'id_escola' AS id_escola,
    payload ->> 'id_aluno' AS id_aluno,
    payload ->> 'serie' AS serie,
    payload ->> 'rede' AS rede,
    payload ->> 'presenca' AS presenca,
    payload ->> 'preenchimento_caderno' AS preenchimento_caderno,
    payload ->> 'alfabetizado' AS alfabetizado,
    payload ->> 'proficiencia' AS proficiencia,
    payload ->> 'peso_aluno' AS peso_aluno,
    payload ->> 'ts_submissao' AS ts_submissao
FROM read_messages
WHERE payload_year IS NOT NULL
