-- after: revenue_star
SELECT ano, CAST(SUM(CAST(valor AS DECIMAL(18,2))) AS DOUBLE) AS total_nacional FROM star GROUP BY ano
