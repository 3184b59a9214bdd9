-- after: revenue_star
, v AS (SELECT sigla_uf, ano, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS valor FROM star WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf, ano),
p AS (SELECT ano, sigla_uf, MAX(populacao) AS populacao FROM population GROUP BY ano, sigla_uf),
r AS (
    SELECT v.sigla_uf, v.ano, v.valor, p.populacao, v.valor / NULLIF(CAST(p.populacao AS DOUBLE), 0) AS per_capita
    FROM v LEFT JOIN p ON v.ano = p.ano AND v.sigla_uf = p.sigla_uf
)
SELECT CAST(row_number() OVER (ORDER BY per_capita DESC NULLS LAST, sigla_uf, ano) AS INTEGER) AS posicao,
       sigla_uf, ano, valor, populacao, per_capita
FROM r ORDER BY posicao LIMIT 5
