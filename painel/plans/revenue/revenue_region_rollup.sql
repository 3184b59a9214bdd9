-- after: revenue_star
SELECT 'mes' AS nivel, regiao, sigla_uf, ano, mes, COUNT(*) AS n_rows, SUM(valor) AS total
FROM star GROUP BY regiao, sigla_uf, ano, mes
UNION ALL
SELECT 'uf', regiao, sigla_uf, NULL, NULL, COUNT(*), SUM(valor) FROM star GROUP BY regiao, sigla_uf
UNION ALL
SELECT 'regiao', regiao, NULL, NULL, NULL, COUNT(*), SUM(valor) FROM star GROUP BY regiao
UNION ALL
SELECT 'total', NULL, NULL, NULL, NULL, COUNT(*), SUM(valor) FROM star
