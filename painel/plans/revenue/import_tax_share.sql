-- after: revenue_star
, g AS (
    SELECT regiao, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) FILTER (WHERE descricao LIKE '%IMPORTACAO%') AS DOUBLE), 0.0) AS valor_importacao,
           COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total
    FROM star WHERE regiao IS NOT NULL GROUP BY regiao
),
r AS (SELECT *, valor_importacao / NULLIF(total, 0) * 100 AS percentual FROM g)
SELECT CAST(row_number() OVER (ORDER BY percentual DESC NULLS LAST, regiao) AS INTEGER) AS posicao,
       regiao, valor_importacao, total, percentual
FROM r
