-- after: revenue_star
, g AS (
    SELECT sigla_uf,
           CASE WHEN COUNT(*) FILTER (WHERE ano = 2022) > 0 THEN COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) FILTER (WHERE ano = 2022) AS DOUBLE), 0.0) END AS valor_base,
           CASE WHEN COUNT(*) FILTER (WHERE ano = 2023) > 0 THEN COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) FILTER (WHERE ano = 2023) AS DOUBLE), 0.0) END AS valor
    FROM star WHERE sigla_uf IS NOT NULL AND ano IN (2022, 2023) AND mes <= 12 GROUP BY sigla_uf
),
r AS (SELECT *, (valor / NULLIF(valor_base, 0) - 1) * 100 AS pct_growth FROM g)
SELECT CAST(row_number() OVER (ORDER BY pct_growth DESC NULLS LAST, sigla_uf) AS INTEGER) AS posicao,
       sigla_uf, valor_base, valor, pct_growth
FROM r ORDER BY posicao LIMIT 5
