-- after: revenue_star
SELECT mes, nome_mes, CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE) AS total FROM star WHERE sigla_uf = 'SP' AND ano = 2023 GROUP BY mes, nome_mes
