-- after: jobs_silver
, g AS (
    SELECT sigla_uf, ano,
           CASE grau_instrucao_apos_2005 WHEN 1 THEN 'Analfabeto' WHEN 2 THEN 'Fund. incompleto' WHEN 3 THEN 'Fund. incompleto'
                WHEN 4 THEN 'Fund. incompleto' WHEN 5 THEN 'Fund. completo' WHEN 6 THEN 'Médio incompleto'
                WHEN 7 THEN 'Médio completo' WHEN 8 THEN 'Superior incompleto' WHEN 9 THEN 'Superior completo'
                WHEN 10 THEN 'Pós-graduação' WHEN 11 THEN 'Pós-graduação' END AS escolaridade,
           (CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Feminino') AS DOUBLE) / NULLIF(COUNT(valor_remuneracao_media) FILTER (WHERE sexo = 'Feminino'), 0)) AS salario_feminino,
           (CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Masculino') AS DOUBLE) / NULLIF(COUNT(valor_remuneracao_media) FILTER (WHERE sexo = 'Masculino'), 0)) AS salario_masculino
    FROM silver_jobs
    WHERE grau_instrucao_apos_2005 IS NOT NULL AND valor_remuneracao_media IS NOT NULL AND sexo IS NOT NULL AND sigla_uf IS NOT NULL
    GROUP BY ALL
),
e AS (
    SELECT *, round_even((salario_masculino - salario_feminino) / NULLIF(salario_feminino, 0) * 100 * 100, 0) / 100 + 0.0 AS gap_pct
    FROM g WHERE escolaridade IS NOT NULL
),
s0 AS (
    SELECT escolaridade,
           SUM(CAST(round_even(salario_masculino * 1000000, 0) AS HUGEINT)) AS s_m, COUNT(salario_masculino) AS n_m,
           SUM(CAST(round_even(salario_feminino * 1000000, 0) AS HUGEINT)) AS s_f, COUNT(salario_feminino) AS n_f,
           SUM(CAST(round_even(gap_pct * 1000000, 0) AS HUGEINT)) AS s_gap, COUNT(gap_pct) AS n_gap
    FROM e GROUP BY escolaridade
),
s1 AS (SELECT *, CASE WHEN n_m > 0 THEN ((s_m % (n_m * 10000)) + n_m * 10000) % (n_m * 10000) END AS r_m, CASE WHEN n_f > 0 THEN ((s_f % (n_f * 10000)) + n_f * 10000) % (n_f * 10000) END AS r_f, CASE WHEN n_gap > 0 THEN ((s_gap % (n_gap * 10000)) + n_gap * 10000) % (n_gap * 10000) END AS r_gap FROM s0),
s AS (
    SELECT escolaridade,
           (((s_m - r_m) // (n_m * 10000)) + CASE WHEN 2 * r_m > (n_m * 10000) THEN 1 WHEN 2 * r_m = (n_m * 10000) THEN ((((s_m - r_m) // (n_m * 10000)) % 2) + 2) % 2 ELSE 0 END) / 100.0 AS salario_masculino,
           (((s_f - r_f) // (n_f * 10000)) + CASE WHEN 2 * r_f > (n_f * 10000) THEN 1 WHEN 2 * r_f = (n_f * 10000) THEN ((((s_f - r_f) // (n_f * 10000)) % 2) + 2) % 2 ELSE 0 END) / 100.0 AS salario_feminino,
           (((s_gap - r_gap) // (n_gap * 10000)) + CASE WHEN 2 * r_gap > (n_gap * 10000) THEN 1 WHEN 2 * r_gap = (n_gap * 10000) THEN ((((s_gap - r_gap) // (n_gap * 10000)) % 2) + 2) % 2 ELSE 0 END) / 100.0 AS gap_pct
    FROM s1
)
SELECT CAST(row_number() OVER (ORDER BY list_position(['Analfabeto', 'Fund. incompleto', 'Fund. completo', 'Médio incompleto',
            'Médio completo', 'Superior incompleto', 'Superior completo', 'Pós-graduação'], escolaridade)) AS INTEGER) AS posicao,
       escolaridade, salario_masculino, salario_feminino, gap_pct
FROM s
