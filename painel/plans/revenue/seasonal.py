"""Trend and season of monthly revenue, per tax and in total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from painel.operators.aggregate import sum_or_zero
from painel.operators.seasonal import TOTAL, every_month, month_number, seasonal_parts


def monthly_series(star: DataFrame) -> DataFrame:
    """``descricao, month, valor``: revenue by tax and in total, for every month from a series' first to its last.

    A month without rows has a null value.
    """
    per_tax = star.groupBy("descricao", "ano", "mes").agg(sum_or_zero("valor").alias("valor"))
    held = (
        per_tax.select(F.explode(F.array("descricao", F.lit(TOTAL))).alias("descricao"), month_number().alias("month"), "valor")
        .groupBy("descricao", "month")
        .agg(F.sum("valor").alias("valor"))
    )
    return every_month(held, "descricao", "valor")


def seasonal_adjustment(star: DataFrame) -> DataFrame:
    """Each month's revenue with its trend, seasonal factor and seasonally adjusted value."""
    return seasonal_parts(monthly_series(star), "descricao", "valor")
