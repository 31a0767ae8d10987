WITH published AS (
    SELECT ano, id_municipio, rede, max(taxa_alfabetizacao) AS published_rate, count(*) AS copies
    FROM silver_municipal_results
    GROUP BY ALL
)
SELECT ano, id_municipio, rede,
    indicador_alfabetizacao AS computed_rate,
    published_rate,
    coalesce(copies, 0) AS published_rows,
    round(computed_rate - published_rate, 2) AS difference,
    CASE WHEN copies IS NULL THEN 'computed' WHEN qtd_alunos IS NULL THEN 'published'
        ELSE 'both' END AS found_in
FROM silver_indicator FULL JOIN published USING (ano, id_municipio, rede)
WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND rede IN ('1', '2', '3', '4')
