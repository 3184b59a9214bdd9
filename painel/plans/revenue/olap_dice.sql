-- after: revenue_star
SELECT sigla_uf, descricao, CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE) AS total FROM star
WHERE sigla_uf IN ('SP', 'RJ') AND BK_Tributo IN ('irpf', 'ipi_fumo') GROUP BY sigla_uf, descricao
