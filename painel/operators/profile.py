"""Describing the columns of a table: gaps, distinct values, range and examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, in order, with exact counts.

    ``posicao, variavel, tipo, n_linhas, n_nulos, n_distintos, minimo, maximo,
    exemplos``.  NaN counts as null.  All columns are counted in one pass: equal
    values meet first, so a value that fills a column is one row per task.
    """

    def cell(position: int, field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        number = F.lit(None).cast("double")
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            value = F.when(~F.isnan(value), value + 0.0)  # one zero, whatever its sign
        if isinstance(field.dataType, T.NumericType):
            number = value.cast("double")
        return F.struct(F.lit(position).alias("posicao"), value.cast("string").alias("text"), number.alias("number"))

    fields = list(enumerate(df.schema.fields, 1))
    values = (
        df.select(F.inline(F.array(*(cell(*field) for field in fields))))
        .groupBy("posicao", "text")
        .agg(F.count("*").alias("n"), F.any_value("number").alias("number"))
    )
    examples = F.array(F.min("text"), F.max("text"), F.any_value("text", F.lit(True)))
    counted = values.groupBy("posicao").agg(
        F.sum("n").alias("n_linhas"),
        F.sum(F.when(F.col("text").isNull(), F.col("n"))).alias("n_nulos"),
        F.count("text").alias("n_distintos"),
        F.min("number").alias("minimo"),
        F.max("number").alias("maximo"),
        F.array_distinct(F.array_compact(examples)).alias("exemplos"),
    )
    names = [(position, field.name, field.dataType.simpleString()) for position, field in fields]
    columns = df.sparkSession.createDataFrame(names, "posicao int, variavel string, tipo string")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return columns.join(counted, "posicao", "left").select(
        "posicao", "variavel", "tipo", count("n_linhas"), count("n_nulos"), count("n_distintos"), "minimo", "maximo",
        F.coalesce("exemplos", F.array().cast("array<string>")).alias("exemplos"),
    )
