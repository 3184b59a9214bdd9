WITH silver_jobs AS (
    SELECT ano, sigla_uf,
           CASE sexo WHEN 1 THEN 'Masculino' WHEN 2 THEN 'Feminino' END AS sexo,
           idade, cbo_2002, cnae_2_subclasse, valor_remuneracao_media, grau_instrucao_apos_2005,
           CASE WHEN idade IS NULL OR idade <= 0 OR idade > 120 THEN NULL
                WHEN idade <= 17 THEN '<18' WHEN idade <= 24 THEN '18-24' WHEN idade <= 29 THEN '25-29'
                WHEN idade <= 39 THEN '30-39' WHEN idade <= 49 THEN '40-49' WHEN idade <= 59 THEN '50-59'
                ELSE '60+' END AS faixa_etaria_calculada
    FROM job_contracts
    WHERE vinculo_ativo_3112 = '1'
),
sectors AS (
    SELECT *,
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
        SELECT *,
               CASE WHEN regexp_matches(substr(cnae_2_subclasse, 1, 2), '^\s*[+-]?[0-9]+\s*$')
                    THEN TRY_CAST(trim(substr(cnae_2_subclasse, 1, 2)) AS INTEGER) END AS d
        FROM silver_jobs
        WHERE sigla_uf IS NOT NULL AND cnae_2_subclasse IS NOT NULL AND cnae_2_subclasse <> ''
          AND valor_remuneracao_media IS NOT NULL AND sexo IS NOT NULL
    ) x
),
by_sector AS (
    SELECT sigla_uf, ano, setor, sexo, COUNT(*) AS n_vinculos, (CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(valor_remuneracao_media), 0)) AS salario_medio
    FROM sectors GROUP BY sigla_uf, ano, setor, sexo
),
sector_gap AS (
    SELECT sigla_uf, ano, setor,
           round_even(((CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Masculino') AS DOUBLE) / NULLIF(COUNT(valor_remuneracao_media) FILTER (WHERE sexo = 'Masculino'), 0))
                       - (CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Feminino') AS DOUBLE) / NULLIF(COUNT(valor_remuneracao_media) FILTER (WHERE sexo = 'Feminino'), 0)))
                      / NULLIF((CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Feminino') AS DOUBLE) / NULLIF(COUNT(valor_remuneracao_media) FILTER (WHERE sexo = 'Feminino'), 0)), 0) * 100 * 100, 0) / 100 + 0.0 AS gap_pct
    FROM sectors GROUP BY sigla_uf, ano, setor
),
gap_by_sector AS (
    SELECT b.sigla_uf, b.ano, b.setor, b.sexo, b.n_vinculos, b.salario_medio,
           CAST(SUM(b.n_vinculos) OVER (PARTITION BY b.sigla_uf, b.ano, b.setor) AS BIGINT) AS total_vinculos,
           round_even(CAST(b.n_vinculos AS DOUBLE) / SUM(b.n_vinculos) OVER (PARTITION BY b.sigla_uf, b.ano, b.setor) * 100 * 100, 0) / 100 + 0.0 AS share_pct,
           g.gap_pct
    FROM by_sector b JOIN sector_gap g ON b.sigla_uf = g.sigla_uf AND b.ano = g.ano AND b.setor = g.setor
),
female_sums AS (
    SELECT setor,
           SUM(CAST(round_even(share_pct * 1000000, 0) AS HUGEINT)) AS s_share, COUNT(share_pct) AS n_share,
           SUM(CAST(round_even(gap_pct * 1000000, 0) AS HUGEINT)) AS s_gap, COUNT(gap_pct) AS n_gap,
           SUM(CAST(round_even(salario_medio * 1000000, 0) AS HUGEINT)) AS s_sal, COUNT(salario_medio) AS n_sal
    FROM gap_by_sector WHERE sexo = 'Feminino' GROUP BY setor
),
female_rem AS (
    SELECT *, CASE WHEN n_share > 0 THEN ((s_share % (n_share * 10000)) + n_share * 10000) % (n_share * 10000) END AS r_share, CASE WHEN n_gap > 0 THEN ((s_gap % (n_gap * 10000)) + n_gap * 10000) % (n_gap * 10000) END AS r_gap, CASE WHEN n_sal > 0 THEN ((s_sal % (n_sal * 10000)) + n_sal * 10000) % (n_sal * 10000) END AS r_sal
    FROM female_sums
),
female_share AS (
    SELECT setor,
           (((s_share - r_share) // (n_share * 10000)) + CASE WHEN 2 * r_share > (n_share * 10000) THEN 1 WHEN 2 * r_share = (n_share * 10000) THEN ((((s_share - r_share) // (n_share * 10000)) % 2) + 2) % 2 ELSE 0 END) / 100.0 AS share_pct,
           (((s_gap - r_gap) // (n_gap * 10000)) + CASE WHEN 2 * r_gap > (n_gap * 10000) THEN 1 WHEN 2 * r_gap = (n_gap * 10000) THEN ((((s_gap - r_gap) // (n_gap * 10000)) % 2) + 2) % 2 ELSE 0 END) / 100.0 AS gap_pct,
           (((s_sal - r_sal) // (n_sal * 10000)) + CASE WHEN 2 * r_sal > (n_sal * 10000) THEN 1 WHEN 2 * r_sal = (n_sal * 10000) THEN ((((s_sal - r_sal) // (n_sal * 10000)) % 2) + 2) % 2 ELSE 0 END) / 100.0 AS salario_medio
    FROM female_rem
)
