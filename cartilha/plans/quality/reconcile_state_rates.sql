WITH published AS (
    SELECT ano, sigla_uf, rede, max(taxa_alfabetizacao) AS published_rate
    FROM typed_state_results
    WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL AND rede IN ('0', '1', '2', '3', '4', '5', '6')
    GROUP BY ALL
)
SELECT s.*,
    count(p.rede) AS pupils,
    round(100 * sum(peso_alfabetizados) / nullif(sum(peso_total), 0), 2) AS computed_rate,
    round(computed_rate - published_rate, 2) AS difference
FROM published s
LEFT JOIN placed_pupils p ON p.ano = s.ano AND p.sigla_uf = s.sigla_uf AND list_contains(
    CASE s.rede WHEN '0' THEN ['1', '2', '3', '4'] WHEN '5' THEN ['2', '3']
        WHEN '6' THEN ['1', '2', '3'] ELSE [s.rede] END,
    p.rede
)
GROUP BY s.ano, s.sigla_uf, s.rede, published_rate
