WITH landed AS (
    SELECT ano, mes, sigla_uf, CASE sexo WHEN 1 THEN 'Masculino' WHEN 3 THEN 'Feminino' END AS sexo,
           CASE WHEN idade <= 0 OR idade > 120 THEN NULL
                WHEN idade <= 17 THEN '<18' WHEN idade <= 24 THEN '18-24' WHEN idade <= 29 THEN '25-29'
                WHEN idade <= 39 THEN '30-39' WHEN idade <= 49 THEN '40-49' WHEN idade <= 59 THEN '50-59'
                WHEN idade > 59 THEN '60+' END AS faixa_etaria,
           saldo_movimentacao AS saldo, salario_mensal, data_carga
    FROM job_movements
),
counted AS (
    SELECT *, CAST(date_trunc('month', data_carga) + INTERVAL 1 MONTH AS DATE) AS corte
    FROM landed
    WHERE ano IS NOT NULL AND mes IS NOT NULL AND sigla_uf IS NOT NULL AND sexo IS NOT NULL AND faixa_etaria IS NOT NULL
),
known AS (
    SELECT r.ano, r.mes, r.sigla_uf, r.sexo, r.faixa_etaria, r.corte,
           COUNT(*) FILTER (WHERE c.saldo = 1) AS admissoes,
           COUNT(*) FILTER (WHERE c.saldo = -1) AS desligamentos,
           CAST(COALESCE(SUM(c.saldo), 0) AS BIGINT) AS saldo,
           AVG(c.salario_mensal) FILTER (WHERE c.saldo = 1) AS salario_medio_admissao
    FROM (SELECT DISTINCT ano, mes, sigla_uf, sexo, faixa_etaria, corte FROM counted) r
    JOIN counted c ON c.ano = r.ano AND c.mes = r.mes AND c.sigla_uf = r.sigla_uf AND c.sexo = r.sexo
                  AND c.faixa_etaria = r.faixa_etaria AND c.data_carga < r.corte
    GROUP BY r.ano, r.mes, r.sigla_uf, r.sexo, r.faixa_etaria, r.corte
)
SELECT *, saldo - LAG(saldo) OVER (PARTITION BY ano, mes, sigla_uf, sexo, faixa_etaria ORDER BY corte) AS revisao
FROM known
