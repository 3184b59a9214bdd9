-- after: revenue_star
, s AS (SELECT descricao, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total FROM star GROUP BY descricao),
r AS (SELECT descricao, total, total / NULLIF(CAST(SUM(CAST(total AS DECIMAL(38,2))) OVER () AS DOUBLE), 0) * 100 AS share_pct FROM s)
SELECT CAST(row_number() OVER (ORDER BY share_pct DESC NULLS LAST, descricao) AS INTEGER) AS posicao, descricao, total, share_pct
FROM r ORDER BY posicao LIMIT 5
