WITH areas AS (
    SELECT *, unnest(['country', 'region', 'state']) AS geo_level,
        unnest([NULL, nome_regiao, sigla_uf]) AS area
    FROM placed_pupils
    WHERE ano IS NOT NULL AND rede IN ('2', '3')
)
SELECT ano, geo_level, area,
    count(*) AS pupils,
    count(*) FILTER (registro_valido) AS valid_pupils,
    round(100 * sum(peso_alfabetizados) / nullif(sum(peso_total), 0), 2) AS rate,
    100 * count(*) FILTER (registro_valido AND proficiencia >= 743) / nullif(valid_pupils, 0)
        AS unweighted_rate
FROM areas
GROUP BY ano, geo_level, area
