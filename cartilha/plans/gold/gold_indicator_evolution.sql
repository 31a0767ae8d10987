WITH rates AS (
    SELECT ano, id_municipio, indicador_alfabetizacao AS rate
    FROM silver_indicator
    WHERE rede = '3' AND indicador_alfabetizacao IS NOT NULL
)
SELECT id_municipio, nome AS nome_municipio, sigla_uf, nome_uf, nome_regiao,
    earlier.rate AS indicador_2023,
    later.rate AS indicador_2024,
    round(later.rate - earlier.rate, 2) AS variacao_pontos,
    CASE sign(later.rate - earlier.rate) WHEN 1 THEN 'MELHOROU' WHEN -1 THEN 'PIOROU'
        ELSE 'ESTAVEL' END AS situacao_evolucao
FROM rates earlier
JOIN rates later USING (id_municipio)
LEFT JOIN silver_directory USING (id_municipio)
WHERE earlier.ano = 2023 AND later.ano = 2024
