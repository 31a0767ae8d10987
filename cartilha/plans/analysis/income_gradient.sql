WITH areas AS (
    SELECT ano, id_municipio, peso_aluno AS weight, renda_per_capita AS income,
        if(proficiencia >= 743, 100, 0) AS outcome,
        unnest(['country', 'region', 'state']) AS geo_level,
        unnest([NULL, nome_regiao, sigla_uf]) AS area
    FROM placed_pupils JOIN census_figures USING (id_municipio)
    WHERE ano IS NOT NULL AND rede IN ('2', '3') AND registro_valido AND peso_aluno > 0
        AND renda_per_capita IS NOT NULL
), lined_up AS (
    SELECT *,
        (sum(weight) OVER (PARTITION BY ano, geo_level, area ORDER BY income)
            - sum(weight) OVER (PARTITION BY ano, geo_level, area, income) / 2)
            / sum(weight) OVER (PARTITION BY ano, geo_level, area) AS place
    FROM areas
)
SELECT ano, geo_level, area,
    count(*) AS pupils,
    count(DISTINCT id_municipio) AS municipalities,
    round(weighted_avg(outcome, weight), 2) AS rate,
    CASE WHEN min(income) < max(income) THEN round(
        (weighted_avg(outcome * place, weight)
            - weighted_avg(outcome, weight) * weighted_avg(place, weight))
        / (weighted_avg(place * place, weight) - weighted_avg(place, weight) ** 2), 2
    ) END AS slope_index
FROM lined_up
GROUP BY ano, geo_level, area
