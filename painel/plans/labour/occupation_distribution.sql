-- after: jobs_silver
, g AS (
    SELECT ano, sigla_uf, cbo_2002, sexo, COUNT(*) AS n_vinculos, (CAST(SUM(CAST(valor_remuneracao_media AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(valor_remuneracao_media), 0)) AS salario_medio
    FROM silver_jobs
    WHERE sigla_uf IS NOT NULL AND cbo_2002 IS NOT NULL AND cbo_2002 <> '' AND valor_remuneracao_media IS NOT NULL AND sexo IS NOT NULL
    GROUP BY ano, sigla_uf, cbo_2002, sexo
)
SELECT ano, sigla_uf, cbo_2002, sexo, n_vinculos, salario_medio,
       CAST(SUM(n_vinculos) OVER (PARTITION BY ano, sigla_uf, cbo_2002) AS BIGINT) AS total_vinculos,
       round_even(CAST(n_vinculos AS DOUBLE) / SUM(n_vinculos) OVER (PARTITION BY ano, sigla_uf, cbo_2002) * 100 * 100, 0) / 100 + 0.0 AS share_pct
FROM g
