-- after: movements_silver
SELECT CAST(ano AS VARCHAR) AS ano, sigla_uf, sexo, CAST(SUM(saldo) AS BIGINT) AS saldo
FROM balance WHERE sexo IN ('Masculino', 'Feminino') GROUP BY ano, sigla_uf, sexo
