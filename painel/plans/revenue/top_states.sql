-- after: revenue_star
, s AS (SELECT sigla_uf, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS valor FROM star WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf)
SELECT CAST(row_number() OVER (ORDER BY valor DESC, sigla_uf) AS INTEGER) AS posicao, sigla_uf, valor, valor / 1e9 AS valor_B
FROM s ORDER BY posicao LIMIT 5
