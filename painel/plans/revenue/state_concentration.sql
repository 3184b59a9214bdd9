-- after: revenue_star
, s AS (SELECT sigla_uf, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS valor FROM star WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf),
c AS (
    SELECT sigla_uf, valor,
           CAST(SUM(CAST(valor AS DECIMAL(38,2))) OVER (ORDER BY valor DESC, sigla_uf ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
             / NULLIF(CAST(SUM(CAST(valor AS DECIMAL(38,2))) OVER () AS DOUBLE), 0) * 100 AS share_acumulado
    FROM s
)
SELECT CAST(row_number() OVER (ORDER BY valor DESC, sigla_uf) AS INTEGER) AS posicao, sigla_uf, valor, share_acumulado
FROM c WHERE share_acumulado <= 55
