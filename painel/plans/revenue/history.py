"""The state dimension's history: versions with validity dates, and facts keyed by the version of their month.

The dimension holds one row per state and version, so it stays small; facts
find their version by state and month in one join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from painel.operators.quality import fail_if_null
from painel.operators.window import number_rows
from painel.plans.revenue.star import VALID_TO, state_revenue

VERSIONS = T.StructType(
    [
        T.StructField("SK_Localidade", T.IntegerType()),
        T.StructField("sigla_uf", T.StringType()),
        T.StructField("nome_uf", T.StringType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("data_inicio", T.DateType()),
        T.StructField("data_fim", T.DateType()),
        T.StructField("is_current", T.IntegerType()),
    ]
)


def no_versions(spark: SparkSession) -> DataFrame:
    """The dimension before its first delivery."""
    return spark.createDataFrame([], VERSIONS)


def open_versions(stored: DataFrame, states: DataFrame, valid_from: dt.date) -> DataFrame:
    """``stored`` with a first version for every row of ``states`` (``sigla_uf, nome_uf, regiao``).

    New versions get the keys after the highest one given so far, by state code, null last.
    """
    highest = F.coalesce(stored.select(F.max("SK_Localidade")).scalar(), F.lit(0))
    numbered = number_rows(states, [F.col("sigla_uf").asc_nulls_last()], "place")
    opened = numbered.select(
        (highest + F.col("place")).alias("SK_Localidade"),
        "sigla_uf",
        "nome_uf",
        "regiao",
        F.lit(valid_from).alias("data_inicio"),
        F.to_date(F.lit(VALID_TO)).alias("data_fim"),
        F.lit(1).alias("is_current"),
    )
    return stored.unionByName(opened)


def states_without_version(stored: DataFrame, states: DataFrame) -> DataFrame:
    """The rows of ``states`` whose code, null included, the dimension doesn't know."""
    return states.join(stored.select(F.col("sigla_uf").alias("known")), F.col("sigla_uf").eqNullSafe(F.col("known")), "left_anti")


def apply_delivery(stored: DataFrame, states: DataFrame, delivery: DataFrame, valid_from: dt.date) -> DataFrame:
    """The dimension after a delivery of state names and regions, valid from ``valid_from``.

    ``states`` lists the codes (``sigla_uf``) the dimension must hold.  A state
    whose name or region differs from its open version gets a new version and
    the open one ends the day before.  States that the delivery leaves out stay
    as they are; a new one among them has no name or region.  Two entries for
    one state fail the job.
    """
    once = lambda col: F.when(F.count("*") > 1, F.raise_error(F.lit("delivery with two entries for one state"))).otherwise(F.first(col))
    entries = delivery.where("sigla_uf is not null").groupBy("sigla_uf").agg(
        once("nome_uf").alias("nome_uf"), once("regiao").alias("regiao"), F.lit(True).alias("delivered")
    )
    now = states.select("sigla_uf").distinct().join(entries, "sigla_uf", "left")
    current = stored.where("is_current = 1").select(
        F.col("sigla_uf").alias("known"), F.struct("nome_uf", "regiao").alias("before")
    )
    differs = F.col("delivered") & ~F.struct("nome_uf", "regiao").eqNullSafe(F.col("before"))
    changed = (
        now.join(current, F.col("sigla_uf").eqNullSafe(F.col("known")), "left")
        .where(F.col("before").isNull() | differs)
        .select("sigla_uf", "nome_uf", "regiao")
    )
    ended = changed.select(F.col("sigla_uf").alias("changed"), F.lit(1).alias("ended"))
    ends = F.col("ended").isNotNull() & (F.col("is_current") == 1)
    closed = stored.join(ended, F.col("sigla_uf").eqNullSafe(F.col("changed")), "left").select(
        "SK_Localidade", "sigla_uf", "nome_uf", "regiao", "data_inicio",
        F.when(ends, F.lit(valid_from - dt.timedelta(days=1))).otherwise(F.col("data_fim")).alias("data_fim"),
        F.when(ends, 0).otherwise(F.col("is_current")).alias("is_current"),
    )
    return open_versions(closed, changed, valid_from)


def versioned_fact(scanned: DataFrame, versions: DataFrame) -> DataFrame:
    """Fact rows with the key of the state version valid on the first day of their month; fails where none is."""
    rows = state_revenue(scanned)
    month = F.to_date(F.col("SK_Tempo").cast("string"), "yyyyMMdd")
    valid = versions.select(F.col("sigla_uf").alias("state"), "SK_Localidade", "data_inicio", "data_fim")
    joined = rows.join(
        valid, F.col("sigla_uf").eqNullSafe(F.col("state")) & month.between(F.col("data_inicio"), F.col("data_fim")), "left"
    )
    keyed = fail_if_null(joined, "SK_Localidade", "revenue of a state without a version valid in its month")
    return keyed.select("SK_Tempo", "SK_Localidade", "SK_Tributo", "valor")


def version_totals(versions: DataFrame, fact: DataFrame) -> DataFrame:
    """Every version with the number and sum of its facts, 0 where it has none."""
    totals = fact.groupBy("SK_Localidade").agg(F.count("*").alias("n_fatos"), F.sum("valor").alias("valor"))
    return versions.join(totals, "SK_Localidade", "left").select(
        *VERSIONS.names, F.coalesce("n_fatos", F.lit(0)).cast("bigint").alias("n_fatos"), F.coalesce("valor", F.lit(0.0)).alias("valor")
    )
