"""Turnover: how many jobs change hands each month, relative to the jobs there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from painel.functions.codes import industry_section
from painel.plans.labour.combined import job_stock_series

SECTOR = ["sigla_uf", "setor"]


def _setor() -> Column:
    return industry_section("cnae_2_subclasse").alias("setor")


def sector_stock(silver_jobs: DataFrame) -> DataFrame:
    """Active contracts on 31 December by state, sector and year."""
    return silver_jobs.groupBy("sigla_uf", _setor(), "ano").agg(F.count("*").alias("estoque"))


def sector_flows(silver_movements: DataFrame) -> DataFrame:
    """Hires, separations and net jobs by state, sector and month of the movement."""
    balance = F.col("saldo_movimentacao")
    return silver_movements.groupBy("sigla_uf", _setor(), "ano", "mes").agg(
        F.count_if(balance == 1).alias("admissoes"),
        F.count_if(balance == -1).alias("desligamentos"),
        F.coalesce(F.sum(balance), F.lit(0)).cast("long").alias("saldo"),
    )


def job_turnover(stock: DataFrame, flows: DataFrame) -> DataFrame:
    """Monthly hires and separations by state and sector, as percentages of the jobs at the start of the month.

    Takes :func:`sector_stock` and :func:`sector_flows`.  The jobs at the start
    are the latest earlier year's contracts carried forward with the flows
    since.  ``taxa_rotatividade`` takes the lesser of hires and separations:
    the jobs that changed hands, not those won or lost.  The rates are null
    where no jobs are left to relate to.
    """
    zero = F.lit(0)
    hires, separations = F.coalesce("admissoes", zero), F.coalesce("desligamentos", zero)
    start = F.col("estoque_estimado") - F.coalesce("saldo", zero)
    rate = lambda moves: F.when(start > 0, moves * 100 / start)
    return (
        job_stock_series(stock, flows, SECTOR)
        .join(flows, [*SECTOR, "ano", "mes"], "left")
        .select(
            *SECTOR, "ano", "mes",
            start.alias("estoque_inicial"),
            hires.alias("admissoes"),
            separations.alias("desligamentos"),
            rate(hires).alias("taxa_admissao"),
            rate(separations).alias("taxa_desligamento"),
            rate(F.least(hires, separations)).alias("taxa_rotatividade"),
        )
    )
