-- after: jobs_silver
SELECT sigla_uf, ano, setor, sexo, n_vinculos, salario_medio, total_vinculos, share_pct, gap_pct FROM gap_by_sector
