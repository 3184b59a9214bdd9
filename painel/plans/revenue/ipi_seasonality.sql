-- after: revenue_star
SELECT ano, mes, descricao, COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS valor FROM star
WHERE regexp_matches(descricao, 'AUTOMOVEIS|BEBIDAS|FUMO') GROUP BY ano, mes, descricao
