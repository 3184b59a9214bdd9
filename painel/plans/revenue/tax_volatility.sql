-- after: revenue_star
, c AS (
    SELECT descricao, CASE WHEN COUNT(valor) >= 2 THEN stddev_samp(valor) / NULLIF(AVG(valor), 0) END AS cv
    FROM star GROUP BY descricao
)
SELECT CAST(row_number() OVER (ORDER BY cv DESC NULLS LAST, descricao) AS INTEGER) AS posicao, descricao, cv
FROM c ORDER BY posicao LIMIT 5
