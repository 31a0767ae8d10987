WITH judged AS (
    SELECT g.ano, NOT atingiu_meta AS missed,
        round(meta_alfabetizacao - previous.indicador_alfabetizacao, 2) AS score
    FROM gold_targets_vs_results g
    JOIN silver_indicator previous
        ON previous.ano = g.ano - 1 AND previous.id_municipio = g.id_municipio
    WHERE rede = '3' AND g.indicador_alfabetizacao IS NOT NULL AND score IS NOT NULL
), ranked AS (
    SELECT *,
        mean(missed::INTEGER) OVER (PARTITION BY ano ORDER BY score DESC) AS precision_so_far,
        rank() OVER (PARTITION BY ano ORDER BY score)
            + (count(*) OVER (PARTITION BY ano, score) - 1) / 2 AS mid_rank
    FROM judged
)
SELECT ano,
    count(*) AS cases,
    count(*) FILTER (missed) AS positives,
    mean(precision_so_far) FILTER (missed) AS average_precision,
    (sum(mid_rank) FILTER (missed) - positives * (positives + 1) / 2)
        / nullif(positives * (cases - positives), 0) AS roc_area
FROM ranked
GROUP BY ano
