-- after: jobs_silver
SELECT CAST(row_number() OVER (ORDER BY share_pct ASC NULLS LAST, setor) AS INTEGER) AS posicao,
       setor, share_pct, gap_pct, salario_medio
FROM female_share
