-- after: revenue_star
SELECT ano, mes, sigla_uf, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS valor, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) / 1e9 AS valor_B
FROM star WHERE sigla_uf IS NOT NULL GROUP BY ano, mes, sigla_uf
