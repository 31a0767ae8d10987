WITH results AS (
    SELECT *, CASE WHEN rede IN ('1', '2', '3') THEN 'Pública' END AS wider_network
    FROM silver_indicator LEFT JOIN silver_directory USING (id_municipio)
)
SELECT r.ano, r.id_municipio, r.rede, r.nome AS nome_municipio, r.sigla_uf, r.nome_uf,
    r.nome_regiao, r.capital_uf, r.amazonia_legal, r.ddd, r.qtd_alunos, r.peso_total,
    r.peso_alfabetizados, r.indicador_alfabetizacao,
    published.* EXCLUDE (ano, id_municipio, serie, rede),
    own.ano_referencia, own.ano_meta, own.meta_alfabetizacao, own.percentual_participacao,
    own.nivel_alfabetizacao,
    state.meta_alfabetizacao AS meta_uf,
    nation.meta_alfabetizacao AS meta_brasil,
    round(r.indicador_alfabetizacao - own.meta_alfabetizacao, 2) AS diferenca_meta
FROM results r
LEFT JOIN silver_municipal_results published
    ON published.ano = r.ano AND published.id_municipio = r.id_municipio
    AND published.rede = r.rede
LEFT JOIN silver_municipal_targets own
    ON own.ano_referencia = r.ano AND own.id_municipio = r.id_municipio AND own.rede = r.rede
LEFT JOIN silver_state_targets state
    ON state.ano_referencia = r.ano AND state.ano_meta = own.ano_meta
    AND state.sigla_uf = r.sigla_uf AND state.rede IN (r.rede, r.wider_network)
LEFT JOIN silver_national_targets nation
    ON nation.ano_referencia = r.ano AND nation.ano_meta = own.ano_meta
    AND nation.rede IN (r.rede, r.wider_network)
