SELECT incoming.* EXCLUDE (ts_submissao, deliveries),
    CASE WHEN kept.alfabetizado_original IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
    kept.proficiencia AS previous_score
FROM dedup_streamed_pupils incoming
LEFT JOIN silver_pupils kept
    ON kept.ano IS NOT DISTINCT FROM incoming.ano
    AND kept.id_aluno IS NOT DISTINCT FROM incoming.id_aluno
WHERE change_type = 'inserted' OR incoming.proficiencia > kept.proficiencia
    OR (incoming.proficiencia IS NOT NULL AND kept.proficiencia IS NULL)
