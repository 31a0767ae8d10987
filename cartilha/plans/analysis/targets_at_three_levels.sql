WITH targeted AS (
    SELECT i.ano, i.id_municipio, i.rede, d.sigla_uf, i.indicador_alfabetizacao,
        (
            SELECT meta_alfabetizacao FROM current_municipal_targets t
            WHERE t.ano_meta = i.ano AND t.id_municipio = i.id_municipio AND t.rede = i.rede
        ) AS meta_municipio,
        (
            SELECT meta_alfabetizacao FROM silver_state_targets t
            WHERE t.ano_meta = i.ano AND t.sigla_uf = d.sigla_uf
                AND (t.rede = i.rede OR (t.rede = 'Pública' AND i.rede <> '4'))
            ORDER BY t.rede = 'Pública', ano_referencia DESC NULLS LAST, meta_alfabetizacao DESC
            LIMIT 1
        ) AS meta_uf,
        (
            SELECT meta_alfabetizacao FROM silver_national_targets t
            WHERE t.ano_meta = i.ano
                AND (t.rede = i.rede OR (t.rede = 'Pública' AND i.rede <> '4'))
            ORDER BY t.rede = 'Pública', ano_referencia DESC NULLS LAST, meta_alfabetizacao DESC
            LIMIT 1
        ) AS meta_brasil
    FROM silver_indicator i LEFT JOIN silver_directory d USING (id_municipio)
    WHERE i.ano IS NOT NULL AND i.id_municipio IS NOT NULL AND i.rede IN ('1', '2', '3', '4')
)
SELECT *,
    CASE WHEN indicador_alfabetizacao IS NOT NULL THEN
        coalesce(indicador_alfabetizacao >= meta_municipio, false)::BIGINT
        + coalesce(indicador_alfabetizacao >= meta_uf, false)::BIGINT
        + coalesce(indicador_alfabetizacao >= meta_brasil, false)::BIGINT
    END AS targets_met
FROM targeted
