-- after: revenue_star
, series AS (
    SELECT descricao, ano * 12 + mes - 1 AS month, COALESCE(SUM(valor), 0) AS valor FROM star GROUP BY descricao, ano, mes
    UNION ALL
    SELECT 'TOTAL', ano * 12 + mes - 1, COALESCE(SUM(valor), 0) FROM star GROUP BY ano, mes
),
months AS (
    SELECT r.descricao, r.month, s.valor
    FROM (SELECT descricao, UNNEST(range(MIN(month), MAX(month) + 1)) AS month FROM series GROUP BY descricao) r
    LEFT JOIN series s ON s.descricao = r.descricao AND s.month = r.month
),
trends AS (
    SELECT m.descricao, m.month, ANY_VALUE(m.valor) AS valor,
           CASE WHEN COUNT(near.valor) = 13
                THEN SUM(near.valor * CASE WHEN abs(near.month - m.month) = 6 THEN 0.5 ELSE 1 END) / 12 END AS tendencia
    FROM months m
    JOIN months near ON near.descricao = m.descricao AND near.month BETWEEN m.month - 6 AND m.month + 6
    GROUP BY m.descricao, m.month
),
ratios AS (
    SELECT descricao, month % 12 AS place, AVG(valor / NULLIF(tendencia, 0)) AS ratio FROM trends GROUP BY descricao, month % 12
),
factors AS (
    SELECT r.descricao, r.place, r.ratio / NULLIF(y.mean, 0) AS fator_sazonal
    FROM ratios r
    JOIN (SELECT descricao, AVG(ratio) AS mean FROM ratios GROUP BY descricao HAVING COUNT(ratio) = 12) y ON y.descricao = r.descricao
)
SELECT t.descricao, CAST(t.month // 12 AS INTEGER) AS ano, CAST(t.month % 12 + 1 AS INTEGER) AS mes, t.valor, t.tendencia,
       f.fator_sazonal, t.valor / NULLIF(f.fator_sazonal, 0) AS ajustado
FROM trends t
LEFT JOIN factors f ON f.descricao = t.descricao AND f.place = t.month % 12
