"""Summaries of the Gold reports: trends, rankings and a regression.

They read Gold tables, which are already reduced to (state, year, level or
sector) size, so their second-level aggregates and orderings are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from painel.codes import FEMALE
from painel.functions.codes import education_rank
from painel.operators.aggregate import least_squares, mean_of_rounded, rounded_mean
from painel.operators.window import number_rows


def education_summary(gap_by_education: DataFrame) -> DataFrame:
    """Per schooling level: mean men's wage, women's wage and gap, in schooling order."""
    per_level = (
        gap_by_education.where(F.col("escolaridade").isNotNull())
        .groupBy("escolaridade")
        .agg(
            rounded_mean("salario_masculino").alias("salario_masculino"),
            rounded_mean("salario_feminino").alias("salario_feminino"),
            mean_of_rounded("gap_pct").alias("gap_pct"),
        )
    )
    order = [education_rank("escolaridade").asc_nulls_last(), F.col("escolaridade").asc()]
    return number_rows(per_level, order).select(
        "posicao", "escolaridade", "salario_masculino", "salario_feminino", "gap_pct"
    )


def sector_female_share(gap_by_sector: DataFrame) -> DataFrame:
    """Per sector: women's mean share, mean gap and women's mean pay, lowest share first."""
    per_sector = (
        gap_by_sector.where(F.col("sexo") == FEMALE)
        .groupBy("setor")
        .agg(
            mean_of_rounded("share_pct").alias("share_pct"),
            mean_of_rounded("gap_pct").alias("gap_pct"),
            rounded_mean("salario_medio").alias("salario_medio"),
        )
    )
    order = [F.col("share_pct").asc_nulls_last(), F.col("setor").asc()]
    return number_rows(per_sector, order).select("posicao", "setor", "share_pct", "gap_pct", "salario_medio")


def sector_gap_ranking(sector_share: DataFrame) -> DataFrame:
    """Sectors by women's mean gap, largest first; null gaps ranked last."""
    order = [F.col("gap_pct").desc_nulls_last(), F.col("setor").asc()]
    return number_rows(sector_share.drop("posicao"), order).select(
        "posicao", "setor", "share_pct", "gap_pct", "salario_medio"
    )


def share_gap_regression(sector_share: DataFrame) -> DataFrame:
    """Least-squares line of the sector gap on women's share, one point per sector."""
    return least_squares(sector_share, "gap_pct", "share_pct")
