"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from painel.schemas import SOURCE_TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of source table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``base_dir`` with its declared schema.

    Column pruning and filters reach the Parquet scan; the declared schema
    keeps types stable whatever the files infer.
    """
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(base_dir, name))
