"""Declared schemas of the source tables and the landed / Silver layers.

Sources are always read with these schemas, so types never drift with the
data (an all-null column stays typed, codes stay text with leading zeros).
"""

from __future__ import annotations

from pyspark.sql import types as T

from painel.codes import TAX_COLUMNS

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Columns of a landed job-flow year, in landing order.
MOVEMENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ano", _I), ("mes", _I), ("sigla_uf", _S), ("sexo", _I), ("idade", _I),
    ("grau_instrucao", _I), ("cbo_2002", _S), ("cnae_2_subclasse", _S),
    ("tipo_movimentacao", _I), ("saldo_movimentacao", _I), ("salario_mensal", _D),
]

# Columns of a landed job-stock year, in landing order.
CONTRACT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ano", _I), ("sigla_uf", _S), ("sexo", _I), ("idade", _I), ("cbo_2002", _S),
    ("cnae_2_subclasse", _S), ("valor_remuneracao_media", _D),
    ("grau_instrucao_apos_2005", _I),
]

JOB_MOVEMENTS = _struct(
    *MOVEMENT_COLUMNS,
    ("competencia_dec", _I),
    ("data_carga", T.TimestampNTZType()),
)

JOB_CONTRACTS = _struct(*CONTRACT_COLUMNS, ("vinculo_ativo_3112", _S))

SURVEY_PAYLOADS = _struct(
    ("payload_id", _L),
    ("tabela_id", _S),
    ("file_name", _S),
    ("fetched_at", T.TimestampNTZType()),
    ("body", T.BinaryType()),
)

REVENUE_WIDE = _struct(
    ("ano", _I), ("mes", _I), ("sigla_uf", _S), *[(c, _D) for c in TAX_COLUMNS]
)

STATE_DIRECTORY = _struct(("id_uf", _I), ("sigla", _S), ("nome", _S), ("regiao", _S))

POPULATION = _struct(("ano", _I), ("sigla_uf", _S), ("populacao", _L))

SOURCE_TABLES: dict[str, T.StructType] = {
    "job_movements": JOB_MOVEMENTS,
    "job_contracts": JOB_CONTRACTS,
    "survey_payloads": SURVEY_PAYLOADS,
    "revenue_wide": REVENUE_WIDE,
    "state_directory": STATE_DIRECTORY,
    "population": POPULATION,
}

LANDED_MOVEMENTS = _struct(*MOVEMENT_COLUMNS)
LANDED_CONTRACTS = _struct(*CONTRACT_COLUMNS)

# One survey data cell: a flat JSON object of strings.
SIDRA_CELL = T.MapType(_S, _S)
SIDRA_PAYLOAD = T.ArrayType(SIDRA_CELL)

# Landed raw cells of one survey / census table.
LANDED_CELLS = _struct(
    ("payload_id", _L), ("tabela_id", _S), ("pos", _I), ("cell", SIDRA_CELL)
)
