-- after: movements_silver
, hires AS (
    SELECT ano * 12 + mes - 1 AS month,
           CASE WHEN regexp_matches(substr(cnae_2_subclasse, 1, 2), '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(trim(substr(cnae_2_subclasse, 1, 2)) AS INTEGER) END AS d
    FROM silver_movements WHERE saldo_movimentacao = 1
),
by_sector AS (
    SELECT month,
           CASE WHEN d IS NULL THEN 'Desconhecido'
                WHEN d <= 3 THEN 'Agropecuária' WHEN d <= 9 THEN 'Ind. extrativa'
                WHEN d <= 33 THEN 'Ind. transformação' WHEN d = 35 THEN 'Eletricidade e gás'
                WHEN d <= 39 THEN 'Água e saneamento' WHEN d <= 43 THEN 'Construção'
                WHEN d <= 47 THEN 'Comércio' WHEN d <= 53 THEN 'Transporte'
                WHEN d <= 56 THEN 'Alojamento e alimentação' WHEN d <= 63 THEN 'TIC'
                WHEN d <= 66 THEN 'Financeiro' WHEN d = 68 THEN 'Imobiliário'
                WHEN d <= 75 THEN 'Prof. e técnico' WHEN d <= 82 THEN 'Administrativo'
                WHEN d = 84 THEN 'Adm. pública' WHEN d = 85 THEN 'Educação'
                WHEN d <= 88 THEN 'Saúde' WHEN d <= 93 THEN 'Artes e cultura'
                WHEN d <= 96 THEN 'Outros serviços' WHEN d = 97 THEN 'Serv. domésticos'
                ELSE 'Outros' END AS setor
    FROM hires
),
series AS (SELECT setor, month FROM by_sector UNION ALL SELECT 'TOTAL', month FROM by_sector),
months AS (
    SELECT r.setor, r.month, COUNT(s.month) AS admissoes
    FROM (SELECT setor, UNNEST(range(MIN(month), (SELECT MAX(month) FROM hires) + 1)) AS month FROM series GROUP BY setor) r
    LEFT JOIN series s ON s.setor = r.setor AND s.month = r.month
    GROUP BY r.setor, r.month
),
trends AS (
    SELECT m.setor, m.month, ANY_VALUE(m.admissoes) AS admissoes,
           CASE WHEN COUNT(*) = 13
                THEN SUM(near.admissoes * CASE WHEN abs(near.month - m.month) = 6 THEN 0.5 ELSE 1 END) / 12 END AS tendencia
    FROM months m
    JOIN months near ON near.setor = m.setor AND near.month BETWEEN m.month - 6 AND m.month + 6
    GROUP BY m.setor, m.month
),
ratios AS (
    SELECT setor, month % 12 AS place, AVG(admissoes / NULLIF(tendencia, 0)) AS ratio FROM trends GROUP BY setor, month % 12
),
factors AS (
    SELECT r.setor, r.place, r.ratio / NULLIF(y.mean, 0) AS fator_sazonal
    FROM ratios r
    JOIN (SELECT setor, AVG(ratio) AS mean FROM ratios GROUP BY setor HAVING COUNT(ratio) = 12) y ON y.setor = r.setor
)
SELECT t.setor, CAST(t.month // 12 AS INTEGER) AS ano, CAST(t.month % 12 + 1 AS INTEGER) AS mes, t.admissoes, t.tendencia,
       f.fator_sazonal, t.admissoes / NULLIF(f.fator_sazonal, 0) AS ajustado
FROM trends t
LEFT JOIN factors f ON f.setor = t.setor AND f.place = t.month % 12
