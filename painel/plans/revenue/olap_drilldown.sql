-- after: revenue_star
SELECT ano, mes, CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE) AS total FROM star WHERE ano = 2023 GROUP BY ano, mes
