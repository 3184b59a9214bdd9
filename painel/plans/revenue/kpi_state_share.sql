-- after: revenue_star
, s AS (SELECT sigla_uf, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total FROM star GROUP BY sigla_uf),
r AS (SELECT sigla_uf, total, total / NULLIF(CAST(SUM(CAST(total AS DECIMAL(38,2))) OVER () AS DOUBLE), 0) * 100 AS share_pct FROM s)
SELECT CAST(row_number() OVER (ORDER BY share_pct DESC NULLS LAST, sigla_uf) AS INTEGER) AS posicao, sigla_uf, total, share_pct
FROM r WHERE sigla_uf IS NOT NULL ORDER BY posicao LIMIT 5
