"""Season of monthly hires by economic sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from painel.functions.codes import industry_section
from painel.operators.seasonal import TOTAL, every_month, month_number, seasonal_parts


def hiring_seasonality(silver_movements: DataFrame) -> DataFrame:
    """Monthly hires by sector and in total, with trend, seasonal factor and seasonally adjusted hires.

    A sector's series starts with its first hire and ends with the last month
    of any sector; a month between without hires counts as 0.  Hires without a
    readable industry code are a sector of their own.
    """
    hires = silver_movements.where("saldo_movimentacao = 1 and ano is not null and mes is not null")
    per_sector = hires.groupBy(industry_section("cnae_2_subclasse").alias("setor"), month_number().alias("month")).agg(
        F.count("*").alias("admissoes")
    )
    held = (
        per_sector.select(F.explode(F.array("setor", F.lit(TOTAL))).alias("setor"), "month", "admissoes")
        .groupBy("setor", "month")
        .agg(F.sum("admissoes").alias("admissoes"))
    )
    # A window over everything is small here: one row per sector and month.
    series = every_month(held, "setor", "admissoes", last=F.max("month").over(Window.partitionBy()))
    return seasonal_parts(series.fillna(0, "admissoes"), "setor", "admissoes")
