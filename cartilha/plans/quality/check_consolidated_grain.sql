SELECT ano, id_municipio, rede, ano_meta,
    count(*) AS row_count,
    count(DISTINCT meta_uf) AS state_targets,
    count(DISTINCT meta_brasil) AS national_targets,
    count(DISTINCT meta_alfabetizacao) AS municipal_targets,
    count(DISTINCT taxa_alfabetizacao) AS published_rates,
    (sum(qtd_alunos) - min(qtd_alunos))::BIGINT AS overcounted_pupils
FROM silver_consolidated
GROUP BY ano, id_municipio, rede, ano_meta
HAVING count(*) > 1
