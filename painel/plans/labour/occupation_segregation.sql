-- after: jobs_silver
, kept AS (
    SELECT sigla_uf, ano, cbo_2002, sexo = 'Masculino' AS man, valor_remuneracao_media AS pay
    FROM silver_jobs
    WHERE sigla_uf IS NOT NULL AND valor_remuneracao_media IS NOT NULL AND sexo IS NOT NULL AND cbo_2002 <> ''
),
whole AS (
    SELECT sigla_uf, ano, COUNT(*) FILTER (WHERE man) AS n_masculino, COUNT(*) FILTER (WHERE NOT man) AS n_feminino,
           COUNT(DISTINCT cbo_2002) AS n_ocupacoes, AVG(pay) FILTER (WHERE man) - AVG(pay) FILTER (WHERE NOT man) AS diferenca
    FROM kept GROUP BY sigla_uf, ano
),
occupations AS (
    SELECT sigla_uf, ano, cbo_2002, COUNT(*) FILTER (WHERE man) AS men, COUNT(*) FILTER (WHERE NOT man) AS women,
           AVG(pay) FILTER (WHERE man) AS men_pay, AVG(pay) FILTER (WHERE NOT man) AS women_pay
    FROM kept GROUP BY sigla_uf, ano, cbo_2002
),
parts AS (
    SELECT o.sigla_uf, o.ano,
           50 * SUM(ABS(o.men / w.n_masculino - o.women / w.n_feminino)) AS dissimilaridade,
           COALESCE(SUM(o.women * (o.men_pay - o.women_pay)) FILTER (WHERE o.men > 0 AND o.women > 0), 0) / ANY_VALUE(w.n_feminino) AS parte_salario
    FROM occupations o
    JOIN whole w ON w.sigla_uf = o.sigla_uf AND w.ano = o.ano
    WHERE w.n_masculino > 0 AND w.n_feminino > 0
    GROUP BY o.sigla_uf, o.ano
)
SELECT w.sigla_uf, w.ano, w.n_masculino, w.n_feminino, w.n_ocupacoes, p.dissimilaridade, w.diferenca,
       p.parte_salario, w.diferenca - p.parte_salario AS parte_ocupacao
FROM whole w
LEFT JOIN parts p ON p.sigla_uf = w.sigla_uf AND p.ano = w.ano
