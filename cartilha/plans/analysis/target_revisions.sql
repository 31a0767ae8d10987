WITH stated AS (
    SELECT id_municipio, rede, ano_meta, ano_referencia, max(meta_alfabetizacao) AS target
    FROM silver_municipal_targets
    GROUP BY ALL
)
SELECT later.id_municipio, later.rede, later.ano_meta, later.ano_referencia,
    earlier.ano_referencia AS previous_reference,
    earlier.target AS previous_target,
    later.target AS new_target,
    round(later.target - earlier.target, 2) AS target_change
FROM stated later
ASOF JOIN stated earlier
    ON later.id_municipio = earlier.id_municipio AND later.rede = earlier.rede
    AND later.ano_meta = earlier.ano_meta AND later.ano_referencia > earlier.ano_referencia
WHERE later.target <> earlier.target
