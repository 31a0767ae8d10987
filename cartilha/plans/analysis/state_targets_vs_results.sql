WITH published AS (
    SELECT ano, sigla_uf, max(taxa_alfabetizacao) AS published_rate
    FROM typed_state_results
    WHERE rede = '5' AND ano IS NOT NULL AND sigla_uf IS NOT NULL
    GROUP BY ALL
), targeted AS (
    SELECT *,
        (
            SELECT meta_alfabetizacao FROM silver_state_targets t
            WHERE rede = 'Pública' AND ano_meta = ano AND p.sigla_uf
                = upper(regexp_replace(t.sigla_uf, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
            ORDER BY ano_referencia DESC NULLS LAST, meta_alfabetizacao DESC LIMIT 1
        ) AS meta_uf,
        (
            SELECT meta_alfabetizacao FROM silver_national_targets
            WHERE rede = 'Pública' AND ano_meta = ano
            ORDER BY ano_referencia DESC NULLS LAST, meta_alfabetizacao DESC LIMIT 1
        ) AS meta_brasil
    FROM published p
)
SELECT *,
    round(published_rate - meta_uf, 2) AS state_gap,
    round(published_rate - meta_brasil, 2) AS national_gap,
    published_rate >= meta_uf AS met_state,
    published_rate >= meta_brasil AS met_national
FROM targeted
