SELECT * EXCLUDE (ts_submissao, deliveries) FROM dedup_streamed_pupils
