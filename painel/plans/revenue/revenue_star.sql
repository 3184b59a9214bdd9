WITH scanned AS (
    SELECT r.ano, r.mes, r.sigla_uf, d.nome AS nome_uf, d.regiao,
           r.imposto_importacao, r.ipi_fumo, r.ipi_bebidas, r.ipi_automoveis, r.cide_combustiveis,
           r.irpf, r.irpj_demais_empresas, r.cofins, r.pis_pasep
    FROM revenue_wide r
    LEFT JOIN (SELECT DISTINCT sigla, nome, regiao FROM state_directory) d ON r.sigla_uf = d.sigla
    WHERE r.ano BETWEEN 2016 AND 2024
),
dim_location AS (
    SELECT sigla_uf, nome_uf, regiao,
           CAST(row_number() OVER (ORDER BY sigla_uf ASC NULLS LAST) AS INTEGER) AS SK_Localidade,
           DATE '2016-01-01' AS data_inicio, DATE '9999-12-31' AS data_fim, 1 AS is_current
    FROM (SELECT DISTINCT sigla_uf, nome_uf, regiao FROM scanned) s
),
dim_tax AS (
    SELECT k AS BK_Tributo, CAST(i AS INTEGER) AS SK_Tributo, upper(replace(k, '_', ' ')) AS descricao
    FROM (VALUES ('imposto_importacao', 1), ('ipi_fumo', 2), ('ipi_bebidas', 3), ('ipi_automoveis', 4),
                 ('cide_combustiveis', 5), ('irpf', 6), ('irpj_demais_empresas', 7), ('cofins', 8),
                 ('pis_pasep', 9)) t(k, i)
),
dim_time AS (
    SELECT CAST(g.d AS DATE) AS data, CAST(strftime(g.d, '%Y%m%d') AS INTEGER) AS SK_Tempo,
           CAST(g.d AS DATE) AS BK_Data, CAST(year(g.d) AS INTEGER) AS ano,
           CAST(month(g.d) AS INTEGER) AS mes, CAST(day(g.d) AS INTEGER) AS dia,
           CAST(quarter(g.d) AS INTEGER) AS trimestre, strftime(g.d, '%B') AS nome_mes
    FROM generate_series(DATE '2016-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)
),
unpivoted AS (
    SELECT s.ano, s.mes, s.sigla_uf, u.k AS BK_Tributo, u.v AS valor
    FROM scanned s,
         UNNEST([{'k': 'imposto_importacao', 'v': s.imposto_importacao}, {'k': 'ipi_fumo', 'v': s.ipi_fumo},
                 {'k': 'ipi_bebidas', 'v': s.ipi_bebidas}, {'k': 'ipi_automoveis', 'v': s.ipi_automoveis},
                 {'k': 'cide_combustiveis', 'v': s.cide_combustiveis}, {'k': 'irpf', 'v': s.irpf},
                 {'k': 'irpj_demais_empresas', 'v': s.irpj_demais_empresas}, {'k': 'cofins', 'v': s.cofins},
                 {'k': 'pis_pasep', 'v': s.pis_pasep}]) t(u)
),
fact AS (
    SELECT CAST(p.ano * 10000 + p.mes * 100 + 1 AS INTEGER) AS SK_Tempo, l.SK_Localidade, x.SK_Tributo,
           CAST(p.valor AS DOUBLE) AS valor
    FROM unpivoted p
    JOIN dim_location l ON p.sigla_uf IS NOT DISTINCT FROM l.sigla_uf
    JOIN dim_tax x ON p.BK_Tributo = x.BK_Tributo
),
star AS (
    SELECT f.SK_Tempo, f.SK_Localidade, f.SK_Tributo, f.valor, t.data, t.ano, t.mes, t.dia, t.trimestre,
           t.nome_mes, l.sigla_uf, l.nome_uf, l.regiao, x.BK_Tributo, x.descricao
    FROM fact f
    JOIN dim_time t ON f.SK_Tempo = t.SK_Tempo
    JOIN dim_location l ON f.SK_Localidade = l.SK_Localidade
    JOIN dim_tax x ON f.SK_Tributo = x.SK_Tributo
)
