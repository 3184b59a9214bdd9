WITH silver_movements AS (
    SELECT ano, mes, sigla_uf,
           CASE sexo WHEN 1 THEN 'Masculino' WHEN 3 THEN 'Feminino' END AS sexo,
           grau_instrucao, cbo_2002, cnae_2_subclasse, tipo_movimentacao, saldo_movimentacao, salario_mensal,
           CASE WHEN idade IS NULL OR idade <= 0 OR idade > 120 THEN NULL
                WHEN idade <= 17 THEN '<18' WHEN idade <= 24 THEN '18-24' WHEN idade <= 29 THEN '25-29'
                WHEN idade <= 39 THEN '30-39' WHEN idade <= 49 THEN '40-49' WHEN idade <= 59 THEN '50-59'
                ELSE '60+' END AS faixa_etaria
    FROM job_movements
),
balance AS (
    SELECT ano, mes, sigla_uf, sexo, faixa_etaria,
           COUNT(*) FILTER (WHERE saldo_movimentacao = 1) AS admissoes,
           COUNT(*) FILTER (WHERE saldo_movimentacao = -1) AS desligamentos,
           CAST(COALESCE(SUM(saldo_movimentacao), 0) AS BIGINT) AS saldo,
           (CAST(SUM(CAST(salario_mensal AS DECIMAL(18,2))) FILTER (WHERE saldo_movimentacao = 1) AS DOUBLE) / NULLIF(COUNT(salario_mensal) FILTER (WHERE saldo_movimentacao = 1), 0)) AS salario_medio_admissao
    FROM silver_movements
    WHERE ano IS NOT NULL AND mes IS NOT NULL AND sigla_uf IS NOT NULL AND sexo IS NOT NULL AND faixa_etaria IS NOT NULL
    GROUP BY ano, mes, sigla_uf, sexo, faixa_etaria
)
