-- after: revenue_star
, s AS (SELECT descricao, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS valor FROM star GROUP BY descricao)
SELECT CAST(row_number() OVER (ORDER BY valor, descricao) AS INTEGER) AS posicao, descricao, valor, valor / 1e9 AS valor_B FROM s
