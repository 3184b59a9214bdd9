SELECT ano, mes, sigla_uf, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE competencia_dec > ano * 100 + mes) AS n_late,
       round_even(CAST(COUNT(*) FILTER (WHERE competencia_dec > ano * 100 + mes) AS DOUBLE) / COUNT(*) * 100.0 * 100, 0) / 100 + 0.0 AS late_pct
FROM job_movements
WHERE sigla_uf IS NOT NULL
GROUP BY ano, mes, sigla_uf
