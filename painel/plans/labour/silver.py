"""Silver layer of the job-flow and job-stock records.

Both are narrow, row-by-row cleanings (map lookups and ``CASE`` chains inside
one code-generated stage): no row is shuffled, so they scale with the input
and leave its partitioning untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from painel.functions.codes import age_band, decode_sex

ACTIVE_FLAG = "1"


def normalize_movements(movements: DataFrame, *more: Column) -> DataFrame:
    """Clean job-flow rows: decode sex, add the age band, drop the raw age.

    No row is removed; codes are kept exactly as landed.  ``more`` columns of
    the source follow the Silver ones.
    """
    return movements.select(
        "ano",
        "mes",
        "sigla_uf",
        decode_sex("sexo", "caged").alias("sexo"),
        "grau_instrucao",
        "cbo_2002",
        "cnae_2_subclasse",
        "tipo_movimentacao",
        "saldo_movimentacao",
        "salario_mensal",
        age_band("idade").alias("faixa_etaria"),
        *more,
    )


def active_contracts(contracts: DataFrame) -> DataFrame:
    """Contracts active on 31 December (the flag is exactly the text ``'1'``)."""
    return contracts.where(F.col("vinculo_ativo_3112") == ACTIVE_FLAG)


def normalize_jobs(contracts: DataFrame) -> DataFrame:
    """Clean active contracts: decode sex, add a computed age band, keep the age.

    The active flag is applied and not output; repeated rows are kept.
    """
    return active_contracts(contracts).select(
        "ano",
        "sigla_uf",
        decode_sex("sexo", "rais").alias("sexo"),
        "idade",
        "cbo_2002",
        "cnae_2_subclasse",
        "valor_remuneracao_media",
        "grau_instrucao_apos_2005",
        age_band("idade").alias("faixa_etaria_calculada"),
    )
