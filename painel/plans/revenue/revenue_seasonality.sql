-- after: revenue_star
SELECT ano, mes, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS valor, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) / 1e9 AS valor_B
FROM star GROUP BY ano, mes
