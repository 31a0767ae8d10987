SELECT ano, id_municipio, rede, qtd_alunos AS total_alunos, peso_total, peso_alfabetizados,
    indicador_alfabetizacao AS indicador
FROM silver_indicator
