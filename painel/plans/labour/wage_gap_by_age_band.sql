-- after: jobs_silver
, g AS (
    SELECT sigla_uf, ano, faixa_etaria_calculada AS faixa_etaria,
           CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Feminino') AS DOUBLE)
             / NULLIF(COUNT(valor_remuneracao_media) FILTER (WHERE sexo = 'Feminino'), 0) AS salario_feminino,
           CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) FILTER (WHERE sexo = 'Masculino') AS DOUBLE)
             / NULLIF(COUNT(valor_remuneracao_media) FILTER (WHERE sexo = 'Masculino'), 0) AS salario_masculino
    FROM silver_jobs
    WHERE sigla_uf IS NOT NULL AND faixa_etaria_calculada IS NOT NULL AND valor_remuneracao_media IS NOT NULL AND sexo IS NOT NULL
    GROUP BY sigla_uf, ano, faixa_etaria_calculada
)
SELECT sigla_uf, ano, faixa_etaria, salario_feminino, salario_masculino,
       round_even((salario_masculino - salario_feminino) / NULLIF(salario_feminino, 0) * 100 * 100, 0) / 100 + 0.0 AS gap_pct
FROM g
