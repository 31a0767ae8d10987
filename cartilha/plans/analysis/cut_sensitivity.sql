SELECT ano, sigla_uf, cut,
    count(*) FILTER (proficiencia >= cut) AS pupils_at_or_above,
    round(100 * coalesce(sum(peso_aluno) FILTER (proficiencia >= cut), 0) / sum(peso_aluno), 2)
        AS rate
FROM (SELECT *, unnest(range(700, 801))::INTEGER AS cut FROM placed_pupils)
WHERE registro_valido AND ano IS NOT NULL AND rede IN ('2', '3') AND peso_aluno > 0
GROUP BY ano, sigla_uf, cut
