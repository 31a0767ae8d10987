SELECT ano,
    count(*) AS total_alunos,
    count(*) FILTER (registro_valido) AS alunos_validos,
    count(*) FILTER (registro_valido IS NOT TRUE) AS alunos_invalidos,
    round(100 * alunos_validos / total_alunos, 2) AS pct_validos,
    count(*) FILTER (alfabetizado_original <> alfabetizado_calculado) AS divergencias,
    count(DISTINCT id_municipio) AS municipios
FROM silver_pupils
GROUP BY ano
