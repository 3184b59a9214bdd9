-- after: revenue_star
, m AS (
    SELECT ano, mes, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_geral,
           COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) FILTER (WHERE descricao LIKE '%BEBIDAS%') AS DOUBLE), 0.0) AS valor_bebidas,
           COUNT(*) FILTER (WHERE descricao LIKE '%BEBIDAS%') AS n_bebidas
    FROM star GROUP BY ano, mes
),
w AS (
    SELECT ano, mes,
           CASE WHEN mes IN (12, 1, 2) THEN 'Verão' WHEN mes IN (3, 4, 5) THEN 'Outono'
                WHEN mes IN (6, 7, 8) THEN 'Inverno' WHEN mes IN (9, 10, 11) THEN 'Primavera' END AS estacao,
           make_date(ano, mes, 1) AS data, total_geral, valor_bebidas,
           valor_bebidas / NULLIF(total_geral, 0) * 100 AS peso_pct
    FROM m WHERE n_bebidas > 0
)
SELECT * FROM w
