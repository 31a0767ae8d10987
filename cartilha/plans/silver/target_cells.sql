-- The filled target cells of all three levels, with network labels decoded.
WITH reports AS (
    SELECT *, 'municipal' AS target_level FROM meta_alfabetizacao_municipio
    UNION ALL BY NAME SELECT *, 'state' AS target_level FROM meta_alfabetizacao_uf
    UNION ALL BY NAME SELECT *, 'national' AS target_level FROM meta_alfabetizacao_brasil
)
SELECT * EXCLUDE (ano, rede, cell),
    ano AS ano_referencia,
    CASE lower(regexp_replace(rede, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        WHEN 'federal' THEN '1' WHEN 'estadual' THEN '2' WHEN 'municipal' THEN '3'
        WHEN 'privada' THEN '4' ELSE rede
    END AS rede,
    right(cell, 4)::BIGINT AS ano_meta
FROM reports UNPIVOT (meta_alfabetizacao FOR cell IN (COLUMNS('^meta_alfabetizacao_\d{4}$')))
WHERE NOT isnan(meta_alfabetizacao)
