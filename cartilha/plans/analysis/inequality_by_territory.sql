WITH categories AS (
    SELECT *, unnest(['nome_regiao', 'capital_uf', 'amazonia_legal']) AS dimension,
        unnest([nome_regiao, capital_uf::VARCHAR, amazonia_legal::VARCHAR]) AS category
    FROM placed_pupils
    WHERE rede IN ('1', '2', '3', '4')
), nationwide AS (
    SELECT ano, rede,
        round(100 * sum(peso_alfabetizados) / nullif(sum(peso_total), 0), 2) AS national_rate
    FROM placed_pupils
    GROUP BY ano, rede
)
SELECT ano, rede, dimension, category,
    count(*) AS pupils,
    round(100 * sum(peso_alfabetizados) / nullif(sum(peso_total), 0), 2) AS rate,
    national_rate,
    round(rate - national_rate, 2) AS gap
FROM categories JOIN nationwide USING (ano, rede)
GROUP BY ano, rede, dimension, category, national_rate
