"""The monthly job balance as it was known at past dates, and its later revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from painel.plans.labour.gold import BALANCE_KEYS
from painel.plans.labour.silver import normalize_movements


def employment_balance_as_of(movements: DataFrame) -> DataFrame:
    """The balance of every profile after each monthly release that held rows of it.

    The rows landed in one calendar month form a release, known from the first
    day of the next (``corte``).  Releases are summed first, then added up over
    time, so each source row is aggregated once however many releases follow.
    The balance known on the first day of a month is each group's latest row up to it.
    """
    saldo, wage = F.col("saldo_movimentacao"), F.col("salario_mensal")
    released = F.add_months(F.trunc(F.col("data_carga").cast("date"), "month"), 1)
    releases = (
        normalize_movements(movements, released.alias("corte"))
        .dropna(subset=[*BALANCE_KEYS, "corte"])
        .groupBy(*BALANCE_KEYS, "corte")
        .agg(
            F.count_if(saldo == 1).alias("hired"),
            F.count_if(saldo == -1).alias("left"),
            F.coalesce(F.sum(saldo), F.lit(0)).alias("net"),
            F.sum(F.when(saldo == 1, wage)).alias("wages"),
            F.count(F.when(saldo == 1, wage)).alias("paid"),
        )
    )
    over_time = Window.partitionBy(*BALANCE_KEYS).orderBy("corte")
    so_far = lambda col: F.sum(col).over(over_time)
    known = releases.select(
        *BALANCE_KEYS,
        "corte",
        so_far("hired").alias("admissoes"),
        so_far("left").alias("desligamentos"),
        so_far("net").cast("bigint").alias("saldo"),
        F.try_divide(so_far("wages"), so_far("paid")).alias("salario_medio_admissao"),
    )
    return known.withColumn("revisao", F.col("saldo") - F.lag("saldo").over(over_time))
