WITH schools AS (
    SELECT ano, id_municipio, rede, id_escola,
        count(*) AS pupils,
        100 * count(*) FILTER (registro_valido) / count(*) AS participation,
        round(100 * sum(peso_alfabetizados) / nullif(sum(peso_total), 0), 2) AS rate
    FROM placed_pupils
    WHERE id_escola IS NOT NULL
    GROUP BY ano, id_municipio, rede, id_escola
)
SELECT schools.*,
    indicador_alfabetizacao AS municipal_rate,
    round(rate - municipal_rate, 2) AS gap,
    CASE WHEN rate IS NOT NULL THEN
        rank() OVER (PARTITION BY ano, id_municipio, rede ORDER BY rate DESC NULLS LAST)
    END AS school_rank
FROM schools JOIN silver_indicator USING (ano, id_municipio, rede)
