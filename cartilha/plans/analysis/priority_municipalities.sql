WITH missed AS (
    SELECT g.*, round(meta_alfabetizacao / 100 * peso_total - peso_alfabetizados, 2) AS shortfall
    FROM gold_targets_vs_results g JOIN silver_indicator USING (ano, id_municipio)
    WHERE rede = '3' AND g.indicador_alfabetizacao < meta_alfabetizacao
)
SELECT ano, sigla_uf,
    row_number() OVER (PARTITION BY ano, sigla_uf ORDER BY shortfall DESC, id_municipio)
        AS priority,
    id_municipio, nome_municipio, indicador_alfabetizacao, meta_alfabetizacao, shortfall,
    100 * shortfall / sum(shortfall) OVER (PARTITION BY ano, sigla_uf) AS state_share
FROM missed
WHERE shortfall > 0
QUALIFY priority <= 10
