WITH known AS (
    SELECT id_municipio, indicador_alfabetizacao AS result,
        ln(renda_per_capita) AS x, alfabetizacao_adultos AS y, taxa_urbanizacao AS z
    FROM silver_indicator JOIN census_figures USING (id_municipio)
    WHERE ano = 2024 AND rede = '3' AND indicador_alfabetizacao IS NOT NULL
        AND renda_per_capita > 0 AND alfabetizacao_adultos + taxa_urbanizacao IS NOT NULL
), points AS (
    SELECT id_municipio, result, [
        coalesce((x - avg(x) OVER ()) / nullif(stddev_pop(x) OVER (), 0), 0),
        coalesce((y - avg(y) OVER ()) / nullif(stddev_pop(y) OVER (), 0), 0),
        coalesce((z - avg(z) OVER ()) / nullif(stddev_pop(z) OVER (), 0), 0)
    ] AS point
    FROM known
), peers AS (
    SELECT own.id_municipio, peer.id_municipio AS peer_id,
        row_number() OVER (
            PARTITION BY own.id_municipio
            ORDER BY list_distance(own.point, peer.point), peer.id_municipio
        )::INTEGER AS peer_rank,
        list_distance(own.point, peer.point) AS distance,
        own.result AS indicador_2024, peer.result AS peer_indicator
    FROM points own JOIN points peer ON own.id_municipio != peer.id_municipio
    QUALIFY peer_rank <= 10
)
SELECT *, avg(peer_indicator) OVER (PARTITION BY id_municipio) AS peer_mean
FROM peers
