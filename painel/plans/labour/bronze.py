"""Filtered scans of the job-flow and job-stock sources, as landed in Bronze.

The year range, the state list and (for contracts) the active flag are plain
predicates, so they reach the Parquet scan (and prune year partitions where
the source is partitioned by year); only the landed columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from painel.codes import DEFAULT_FIRST_YEAR, DEFAULT_LAST_YEAR, DEFAULT_STATES
from painel.plans.labour.silver import active_contracts
from painel.schemas import CONTRACT_COLUMNS, MOVEMENT_COLUMNS


def _years(first_year: int, last_year: int, test_year: int | None) -> F.Column:
    if test_year is not None:
        return F.col("ano") == test_year
    return F.col("ano").between(first_year, last_year)


def scan_movements(
    movements: DataFrame,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    states: Sequence[str] = DEFAULT_STATES,
    test_year: int | None = None,
) -> DataFrame:
    """Job-flow rows of a year range (or one test year) for ``states``, landed columns only."""
    rows = movements.where(_years(first_year, last_year, test_year) & F.col("sigla_uf").isin(list(states)))
    return rows.select(*[c for c, _ in MOVEMENT_COLUMNS])


def scan_active_jobs(
    contracts: DataFrame,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
    states: Sequence[str] = DEFAULT_STATES,
    test_year: int | None = None,
) -> DataFrame:
    """Contracts active on 31 December of a year range for ``states``, landed columns only."""
    rows = active_contracts(contracts).where(
        _years(first_year, last_year, test_year) & F.col("sigla_uf").isin(list(states))
    )
    return rows.select(*[c for c, _ in CONTRACT_COLUMNS])
