WITH jobs AS (
    SELECT sigla_uf, cnae_2_subclasse, ano * 12 + 11 AS month, 1 AS stock, 0 AS hired, 0 AS parted, 0 AS net
    FROM job_contracts WHERE vinculo_ativo_3112 = '1'
    UNION ALL
    SELECT sigla_uf, cnae_2_subclasse, ano * 12 + mes - 1, 0, CASE WHEN saldo_movimentacao = 1 THEN 1 ELSE 0 END,
           CASE WHEN saldo_movimentacao = -1 THEN 1 ELSE 0 END, COALESCE(saldo_movimentacao, 0)
    FROM job_movements
),
divisions AS (
    SELECT *,
           CASE WHEN regexp_matches(substr(cnae_2_subclasse, 1, 2), '^\s*[+-]?[0-9]+\s*$')
                THEN TRY_CAST(trim(substr(cnae_2_subclasse, 1, 2)) AS INTEGER) END AS d
    FROM jobs WHERE sigla_uf IS NOT NULL
),
by_sector AS (
    SELECT sigla_uf, month, stock, hired, parted, net,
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
    FROM divisions
),
monthly AS (
    SELECT sigla_uf, setor, month, SUM(stock) AS stock, SUM(hired) AS hired, SUM(parted) AS parted, SUM(net) AS net
    FROM by_sector GROUP BY sigla_uf, setor, month
),
stock_years AS (SELECT DISTINCT ano FROM job_contracts WHERE vinculo_ativo_3112 = '1'),
months AS (
    SELECT m.month, MAX(y.ano) * 12 + 11 AS base
    FROM (SELECT UNNEST(range((SELECT MIN(ano) + 1 FROM stock_years) * 12, (SELECT MAX(ano * 12 + mes) FROM job_movements))) AS month) m
    JOIN stock_years y ON y.ano < m.month // 12
    GROUP BY m.month
),
series AS (
    SELECT s.sigla_uf, s.setor, m.month,
           CAST(COALESCE(SUM(CASE WHEN j.month = m.base THEN j.stock WHEN j.month < m.month THEN j.net END), 0) AS BIGINT) AS estoque_inicial,
           CAST(COALESCE(SUM(j.hired) FILTER (WHERE j.month = m.month), 0) AS BIGINT) AS admissoes,
           CAST(COALESCE(SUM(j.parted) FILTER (WHERE j.month = m.month), 0) AS BIGINT) AS desligamentos
    FROM (SELECT DISTINCT sigla_uf, setor FROM monthly) s
    CROSS JOIN months m
    LEFT JOIN monthly j ON j.sigla_uf = s.sigla_uf AND j.setor = s.setor AND j.month BETWEEN m.base AND m.month
    GROUP BY s.sigla_uf, s.setor, m.month
)
SELECT sigla_uf, setor, CAST(month // 12 AS INTEGER) AS ano, CAST(month % 12 + 1 AS INTEGER) AS mes,
       estoque_inicial, admissoes, desligamentos,
       CASE WHEN estoque_inicial > 0 THEN 100.0 * admissoes / estoque_inicial END AS taxa_admissao,
       CASE WHEN estoque_inicial > 0 THEN 100.0 * desligamentos / estoque_inicial END AS taxa_desligamento,
       CASE WHEN estoque_inicial > 0 THEN 100.0 * LEAST(admissoes, desligamentos) / estoque_inicial END AS taxa_rotatividade
FROM series
