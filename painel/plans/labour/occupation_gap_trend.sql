-- after: jobs_silver
, pay AS (
    SELECT cbo_2002, ano,
           CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Masculino') AS DOUBLE)
             / NULLIF(COUNT(*) FILTER (WHERE sexo = 'Masculino'), 0) AS men,
           CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Feminino') AS DOUBLE)
             / NULLIF(COUNT(*) FILTER (WHERE sexo = 'Feminino'), 0) AS women
    FROM silver_jobs
    WHERE sigla_uf IS NOT NULL AND valor_remuneracao_media IS NOT NULL AND sexo IS NOT NULL AND cbo_2002 <> ''
    GROUP BY cbo_2002, ano
),
gaps AS (
    SELECT cbo_2002, ano, round_even((men - women) / NULLIF(women, 0) * 100 * 100, 0) / 100 + 0.0 AS gap
    FROM pay WHERE (men - women) / NULLIF(women, 0) IS NOT NULL
),
spans AS (
    SELECT cbo_2002, COUNT(*) AS n_anos, MIN(ano) AS ano_inicial, MAX(ano) AS ano_final,
           CASE WHEN COUNT(*) > 1 THEN regr_slope(gap, ano) END AS variacao_anual
    FROM gaps GROUP BY cbo_2002
)
SELECT s.cbo_2002, s.n_anos, s.ano_inicial, s.ano_final, a.gap AS gap_inicial, b.gap AS gap_final,
       b.gap - a.gap AS variacao, s.variacao_anual
FROM spans s
JOIN gaps a ON a.cbo_2002 = s.cbo_2002 AND a.ano = s.ano_inicial
JOIN gaps b ON b.cbo_2002 = s.cbo_2002 AND b.ano = s.ano_final
