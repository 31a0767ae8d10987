SELECT ano, id_municipio,
    count(*) FILTER (rede IN ('1', '2', '3', '4')) AS atomic_codes,
    count(*) FILTER (rede IN ('0', '5', '6')) AS aggregate_codes,
    count(*) - atomic_codes - aggregate_codes AS unknown_codes,
    atomic_codes > 0 AND aggregate_codes > 0 AS mixed_levels,
    greatest(
        count(*) FILTER (rede IN ('1', '0', '6')),
        count(*) FILTER (rede IN ('2', '0', '5', '6')),
        count(*) FILTER (rede IN ('3', '0', '5', '6')),
        count(*) FILTER (rede IN ('4', '0'))
    ) > 1 AS double_counts
FROM (SELECT DISTINCT ano, id_municipio, rede FROM municipio)
GROUP BY ano, id_municipio
