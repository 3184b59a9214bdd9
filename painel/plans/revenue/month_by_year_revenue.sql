-- after: revenue_star
, m AS (SELECT ano, mes, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS valor FROM star WHERE ano BETWEEN 2016 AND 2024 GROUP BY ano, mes)
SELECT ano, mes, (['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'])[mes] AS nome_mes,
       valor, valor / 1e9 AS valor_B, CAST(SUM(CAST(valor AS DECIMAL(38,2))) OVER (PARTITION BY mes) AS DOUBLE) AS total_mes
FROM m
