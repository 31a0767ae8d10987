SELECT ano, id_municipio, rede, qtd_alunos, indicador_alfabetizacao,
    max(taxa_alfabetizacao) AS published_rate
FROM silver_indicator LEFT JOIN silver_municipal_results USING (ano, id_municipio, rede)
GROUP BY ALL
