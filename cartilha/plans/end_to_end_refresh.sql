WITH steps AS (
    SELECT ano, 'raw' AS step FROM alunos
    UNION ALL SELECT ano, 'kept' FROM silver_pupils
    UNION ALL SELECT ano, 'valid' FROM silver_pupils WHERE registro_valido
    UNION ALL SELECT ano, 'indicator' FROM silver_indicator
    UNION ALL SELECT ano, 'consolidated' FROM silver_consolidated
    UNION ALL SELECT ano, 'target' FROM gold_targets_vs_results
    UNION ALL SELECT ano, 'met' FROM gold_targets_vs_results WHERE atingiu_meta
)
SELECT ano,
    count(*) FILTER (step = 'raw') AS raw_rows,
    count(*) FILTER (step = 'kept') AS kept_pupils,
    count(*) FILTER (step = 'valid') AS valid_pupils,
    count(*) FILTER (step = 'indicator') AS indicator_rows,
    count(*) FILTER (step = 'consolidated') AS consolidated_rows,
    count(*) FILTER (step = 'target') AS target_rows,
    count(*) FILTER (step = 'met') AS targets_met
FROM steps
GROUP BY ano
