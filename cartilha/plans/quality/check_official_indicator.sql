WITH computed AS (
    SELECT ano, count(*) AS pupil_count,
        round(100 * sum(peso_alfabetizados) / nullif(sum(peso_total), 0), 2) AS rate
    FROM placed_pupils
    WHERE rede IN ('2', '3') AND ano IS NOT NULL
    GROUP BY ano
), announced(ano, expected_rate) AS (
    VALUES (2023::BIGINT, 56.0::DOUBLE), (2024, 59.2)
)
SELECT ano, coalesce(pupil_count, 0) AS pupils, rate, expected_rate,
    round(rate - expected_rate, 2) AS difference,
    CASE WHEN expected_rate IS NOT NULL THEN coalesce(abs(difference) <= 0.05, false) END AS passed
FROM computed FULL JOIN announced USING (ano)
