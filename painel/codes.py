"""Code tables of the labour-market and tax-revenue sources.

Every table here is data that must match the published code lists of the
source systems; functions in :mod:`painel.functions` turn them into Spark
column expressions.  Labels stay in Portuguese so that outputs are comparable
with the official publications.
"""

from __future__ import annotations

MALE = "Masculino"
FEMALE = "Feminino"
UNKNOWN = "Desconhecido"

# Sex codes per source system: code -> label.  Any other code is unknown.
SEX_CODES: dict[str, dict[object, str]] = {
    "caged": {1: MALE, 3: FEMALE},      # monthly job flows
    "rais": {1: MALE, 2: FEMALE},       # yearly job stock
    "sidra": {"4": MALE, "5": FEMALE},  # survey and census tables
}

# Age bands, right-closed: (upper bound inclusive, label); ages 1..120 only.
AGE_BANDS: list[tuple[int, str]] = [
    (17, "<18"),
    (24, "18-24"),
    (29, "25-29"),
    (39, "30-39"),
    (49, "40-49"),
    (59, "50-59"),
    (120, "60+"),
]
AGE_MIN_EXCLUSIVE = 0

# Schooling levels in their natural order (lowest first).
EDUCATION_ORDER: list[str] = [
    "Analfabeto",
    "Fund. incompleto",
    "Fund. completo",
    "Médio incompleto",
    "Médio completo",
    "Superior incompleto",
    "Superior completo",
    "Pós-graduação",
]

# Job-stock schooling codes (grau_instrucao_apos_2005) -> level label.
EDUCATION_RAIS: dict[int, str] = {
    1: "Analfabeto",
    2: "Fund. incompleto",
    3: "Fund. incompleto",
    4: "Fund. incompleto",
    5: "Fund. completo",
    6: "Médio incompleto",
    7: "Médio completo",
    8: "Superior incompleto",
    9: "Superior completo",
    10: "Pós-graduação",
    11: "Pós-graduação",
}

# Survey table 7322 schooling codes -> level label (no post-graduate breakdown).
EDUCATION_SIDRA: dict[str, str] = {
    "18837": "Analfabeto",
    "120712": "Fund. incompleto",
    "120713": "Fund. completo",
    "120714": "Médio incompleto",
    "120715": "Médio completo",
    "99712": "Superior incompleto",
    "99713": "Superior completo",
}
EDUCATION_SIDRA_TOTAL = "120704"
HEADCOUNT_VARIABLE = "140"

# Economic sector ladder on the two-digit industry division d: the first rung
# whose test holds wins.  ("le", n) means d <= n, ("eq", n) means d == n.
SECTOR_LADDER: list[tuple[str, int, str]] = [
    ("le", 3, "Agropecuária"),
    ("le", 9, "Ind. extrativa"),
    ("le", 33, "Ind. transformação"),
    ("eq", 35, "Eletricidade e gás"),
    ("le", 39, "Água e saneamento"),
    ("le", 43, "Construção"),
    ("le", 47, "Comércio"),
    ("le", 53, "Transporte"),
    ("le", 56, "Alojamento e alimentação"),
    ("le", 63, "TIC"),
    ("le", 66, "Financeiro"),
    ("eq", 68, "Imobiliário"),
    ("le", 75, "Prof. e técnico"),
    ("le", 82, "Administrativo"),
    ("eq", 84, "Adm. pública"),
    ("eq", 85, "Educação"),
    ("le", 88, "Saúde"),
    ("le", 93, "Artes e cultura"),
    ("le", 96, "Outros serviços"),
    ("eq", 97, "Serv. domésticos"),
]
SECTOR_OTHER = "Outros"

# Survey value sentinels meaning "no value" (after trimming).
SURVEY_SENTINELS: list[str] = ["-", "...", "X", "x", "C", ""]

# State codes with a readable name in the labour reports; others print the code.
STATE_NAMES: dict[int, str] = {
    41: "Paraná",
    42: "Santa Catarina",
    43: "Rio Grande do Sul",
}

# Southern-hemisphere seasons by month.
SEASONS: dict[int, str] = {
    12: "Verão", 1: "Verão", 2: "Verão",
    3: "Outono", 4: "Outono", 5: "Outono",
    6: "Inverno", 7: "Inverno", 8: "Inverno",
    9: "Primavera", 10: "Primavera", 11: "Primavera",
}

# Portuguese month abbreviations, January first.
MONTHS_PT: list[str] = [
    "Jan", "Fev", "Mar", "Abr", "Mai", "Jun",
    "Jul", "Ago", "Set", "Out", "Nov", "Dez",
]

# The nine federal tax columns of the wide revenue table, in surrogate-key order.
TAX_COLUMNS: list[str] = [
    "imposto_importacao",
    "ipi_fumo",
    "ipi_bebidas",
    "ipi_automoveis",
    "cide_combustiveis",
    "irpf",
    "irpj_demais_empresas",
    "cofins",
    "pis_pasep",
]

# Survey slices the labour reports need: table id -> period specification.
SURVEY_PERIODS: dict[str, str] = {
    "4093": "202001-202504",
    "5436": "202001-202504",
    "7322": "2020,2021,2022,2023,2024",
}
CENSUS_TABLES: list[str] = ["10264", "10266", "10268"]
CENSUS_PERIOD = "2022"
SURVEY_REGION_SOUTH = "4"

# Default landing slice of the labour job.
DEFAULT_STATES: list[str] = ["PR", "SC", "RS"]
DEFAULT_STATE_CODES: list[str] = ["41", "42", "43"]
DEFAULT_FIRST_YEAR = 2020
DEFAULT_LAST_YEAR = 2025
