WITH weights AS (
    SELECT *, peso_aluno / sum(peso_aluno) OVER (PARTITION BY ano) AS fraction
    FROM placed_pupils
    WHERE registro_valido AND ano IN (2023, 2024) AND rede IN ('2', '3') AND peso_aluno > 0
), cells AS (
    SELECT nome_regiao, rede,
        coalesce(sum(fraction) FILTER (ano = 2023), 0) AS share_2023,
        coalesce(sum(fraction) FILTER (ano = 2024), 0) AS share_2024,
        100 * sum(peso_alfabetizados) FILTER (ano = 2023) / sum(peso_total) FILTER (ano = 2023)
            AS rate_2023,
        100 * sum(peso_alfabetizados) FILTER (ano = 2024) / sum(peso_total) FILTER (ano = 2024)
            AS rate_2024
    FROM weights
    GROUP BY nome_regiao, rede
)
SELECT *,
    coalesce(rate_2024 - rate_2023, 0) * (share_2023 + share_2024) / 2 AS rate_effect,
    (share_2024 - share_2023) * coalesce((rate_2023 + rate_2024) / 2, rate_2023, rate_2024)
        AS mix_effect
FROM cells
