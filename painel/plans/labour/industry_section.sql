SELECT cnae_2_subclasse, d AS division,
       CASE WHEN d IS NULL THEN 'Desconhecido'
            WHEN d <= 3 THEN 'Agropecuária' WHEN d <= 9 THEN 'Ind. extrativa'
            WHEN d <= 33 THEN 'Ind. transformação' WHEN d = 35 THEN 'Eletricidade e gás'
            WHEN d <= 39 THEN 'Água e saneamento' WHEN d <= 43 THEN 'Construção'
            WHEN d <= 47 THEN 'Comércio' WHEN d <= 53 THEN 'Transporte'
            WHEN d <= 56 THEN 'Alojamento e alimentação' WHEN d <= 63 THEN 'TIC'
            WHEN d <= 66 THEN 'Financeiro' WHEN d = 68 THEN 'Imobiliário'
            WHEN d <= 75 THEN 'Prof. e técnico' WHEN d <= 82 THEN 'Administrativo'
            WHEN d = 84 THEN 'Adm. pública' WHEN d = 85 THEN 'Educação'
            WHEN d <= 88 THEN 'Saúde' WHEN d <= 93 THEN 'Artes e cultura'
            WHEN d <= 96 THEN 'Outros serviços' WHEN d = 97 THEN 'Serv. domésticos'
            ELSE 'Outros' END AS setor
FROM (
    SELECT cnae_2_subclasse,
           CASE WHEN regexp_matches(substr(cnae_2_subclasse, 1, 2), '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(trim(substr(cnae_2_subclasse, 1, 2)) AS INTEGER) END AS d
    FROM (SELECT DISTINCT cnae_2_subclasse FROM job_contracts WHERE cnae_2_subclasse IS NOT NULL) c
) x
