WITH scores AS (
    SELECT *, proficiencia AS x, peso_aluno AS w
    FROM placed_pupils
    WHERE registro_valido AND ano IS NOT NULL AND proficiencia IS NOT NULL AND peso_aluno > 0
        AND rede IN ('1', '2', '3', '4')
), nested_means AS (
    SELECT ano, w, x, [
        sum(x * w) OVER nation / sum(w) OVER nation,
        sum(x * w) OVER region / sum(w) OVER region,
        sum(x * w) OVER state / sum(w) OVER state,
        sum(x * w) OVER town / sum(w) OVER town,
        sum(x * w) OVER network / sum(w) OVER network,
        sum(x * w) OVER school / sum(w) OVER school,
        x
    ] AS means
    FROM scores
    WINDOW nation AS (PARTITION BY ano),
        region AS (PARTITION BY ano, nome_regiao),
        state AS (PARTITION BY ano, nome_regiao, sigla_uf),
        town AS (PARTITION BY ano, id_municipio),
        network AS (PARTITION BY ano, id_municipio, rede),
        school AS (PARTITION BY ano, id_municipio, rede, id_escola)
), levels AS (
    SELECT ano, depth, weighted_avg(pow(means[depth + 1] - means[depth], 2), w) AS part,
        min(x) < max(x) AS varies
    FROM (SELECT *, unnest(range(1, 7)) AS depth FROM nested_means)
    GROUP BY ano, depth
)
SELECT ano,
    ['region', 'state', 'municipality', 'network', 'school', 'pupil'][depth] AS level_name,
    round(part, 2) AS score_variance,
    CASE WHEN varies THEN round(100 * part / sum(part) OVER (PARTITION BY ano), 2) END AS share
FROM levels
