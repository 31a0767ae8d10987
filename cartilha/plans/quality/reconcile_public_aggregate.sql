WITH published AS (
    SELECT ano, id_municipio, max(taxa_alfabetizacao) AS published_rate
    FROM silver_municipal_results
    WHERE rede = '5' AND ano IS NOT NULL AND id_municipio IS NOT NULL
        AND taxa_alfabetizacao IS NOT NULL
    GROUP BY ALL
)
SELECT ano, id_municipio, published_rate,
    count(rede) AS pupils,
    count(DISTINCT rede) AS networks,
    round(100 * sum(peso_alfabetizados) / nullif(sum(peso_total), 0), 2) AS rebuilt_rate,
    round(rebuilt_rate - published_rate, 2) AS difference
FROM published
LEFT JOIN (SELECT * FROM placed_pupils WHERE rede IN ('2', '3')) USING (ano, id_municipio)
GROUP BY ano, id_municipio, published_rate
