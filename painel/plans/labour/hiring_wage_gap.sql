-- after: movements_silver
, g AS (
    SELECT ano, mes, sigla_uf,
           CAST(SUM(CAST(salario_mensal AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Feminino') AS DOUBLE)
             / NULLIF(COUNT(salario_mensal) FILTER (WHERE sexo = 'Feminino'), 0) AS salario_feminino,
           CAST(SUM(CAST(salario_mensal AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Masculino') AS DOUBLE)
             / NULLIF(COUNT(salario_mensal) FILTER (WHERE sexo = 'Masculino'), 0) AS salario_masculino
    FROM silver_movements
    WHERE saldo_movimentacao = 1 AND ano IS NOT NULL AND mes IS NOT NULL AND sigla_uf IS NOT NULL
      AND salario_mensal IS NOT NULL AND sexo IS NOT NULL
    GROUP BY ano, mes, sigla_uf
)
SELECT ano, mes, sigla_uf, salario_feminino, salario_masculino,
       round_even((salario_masculino - salario_feminino) / NULLIF(salario_feminino, 0) * 100 * 100, 0) / 100 + 0.0 AS gap_pct
FROM g
