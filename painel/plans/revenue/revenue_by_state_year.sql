-- after: revenue_star
SELECT sigla_uf,
       SUM(COALESCE(valor, 0)) FILTER (WHERE ano = 2016) AS "2016",
       SUM(COALESCE(valor, 0)) FILTER (WHERE ano = 2017) AS "2017",
       SUM(COALESCE(valor, 0)) FILTER (WHERE ano = 2018) AS "2018",
       SUM(COALESCE(valor, 0)) FILTER (WHERE ano = 2019) AS "2019",
       SUM(COALESCE(valor, 0)) FILTER (WHERE ano = 2020) AS "2020",
       SUM(COALESCE(valor, 0)) FILTER (WHERE ano = 2021) AS "2021",
       SUM(COALESCE(valor, 0)) FILTER (WHERE ano = 2022) AS "2022",
       SUM(COALESCE(valor, 0)) FILTER (WHERE ano = 2023) AS "2023",
       SUM(COALESCE(valor, 0)) FILTER (WHERE ano = 2024) AS "2024"
FROM star
WHERE sigla_uf IS NOT NULL
GROUP BY sigla_uf
