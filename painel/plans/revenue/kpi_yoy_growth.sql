-- after: revenue_star
, y AS (
    SELECT COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) FILTER (WHERE ano = 2022) AS DOUBLE), 0.0) AS total_base,
           COALESCE(CAST(SUM(CAST(valor AS DECIMAL(18,2))) FILTER (WHERE ano = 2023) AS DOUBLE), 0.0) AS total
    FROM star WHERE ano IN (2022, 2023)
)
SELECT 2022 AS ano_base, 2023 AS ano, total_base, total, (total / NULLIF(total_base, 0) - 1) * 100 AS growth_pct FROM y
