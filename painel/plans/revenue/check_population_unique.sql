SELECT ano, sigla_uf, COUNT(*) AS n_rows, COUNT(DISTINCT populacao) AS n_values,
       MIN(populacao) AS min_populacao, MAX(populacao) AS max_populacao
FROM population
GROUP BY ano, sigla_uf
HAVING COUNT(*) > 1
