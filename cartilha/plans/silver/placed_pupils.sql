-- The kept pupils with their municipality's attributes and what each adds to the indicator.
SELECT *,
    CASE WHEN registro_valido THEN peso_aluno ELSE 0 END AS peso_total,
    CASE WHEN registro_valido AND proficiencia >= 743 THEN peso_aluno ELSE 0 END
        AS peso_alfabetizados
FROM silver_pupils LEFT JOIN silver_directory USING (id_municipio)
