-- after: revenue_star
, p AS (SELECT sigla_uf, descricao, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS valor FROM star WHERE sigla_uf IS NOT NULL GROUP BY sigla_uf, descricao),
s AS (SELECT *, valor / NULLIF(CAST(SUM(CAST(valor AS DECIMAL(38,2))) OVER (PARTITION BY sigla_uf) AS DOUBLE), 0) * 100 AS share_pct FROM p),
b AS (SELECT *, row_number() OVER (PARTITION BY sigla_uf ORDER BY share_pct DESC NULLS LAST, descricao) AS rn FROM s),
d AS (SELECT sigla_uf, descricao AS tributo_dominante, share_pct FROM b WHERE rn = 1)
SELECT * FROM d
