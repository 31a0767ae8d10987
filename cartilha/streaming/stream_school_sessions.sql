WITH pauses AS (
    SELECT *, sent - lag(sent) OVER (PARTITION BY id_escola ORDER BY sent) AS pause
    FROM timed_submissions
    WHERE id_escola IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 1800 SECONDS) OVER (PARTITION BY id_escola ORDER BY sent)
            AS session_number
    FROM pauses
)
SELECT id_escola, min(sent) AS session_start, max(sent) AS session_end, count(*) AS deliveries,
    count(DISTINCT id_aluno) AS pupils
FROM numbered
GROUP BY id_escola, session_number
