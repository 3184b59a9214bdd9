"""Monthly series without gaps, and their split into trend, season and the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Name of the series that sums all others.
TOTAL = "TOTAL"


def month_number() -> Column:
    """Months from year 0 to columns ``ano`` and ``mes``."""
    return F.col("ano") * 12 + F.col("mes") - 1


def every_month(held: DataFrame, key: str, value: str, last: Column | str = "month") -> DataFrame:
    """``key, month, value`` for every month from a series' first on; months that ``held`` lacks have a null value.

    A series ends at its own last month, or at ``last``.  ``held`` has one row
    for a series and month.
    """
    following = F.lead("month").over(Window.partitionBy(key).orderBy("month"))
    filled = held.select(key, value, F.col("month").alias("held"), F.coalesce(following - 1, last).alias("until"))
    return filled.select(key, value, "held", F.explode(F.sequence("held", "until")).alias("month")).select(
        key, "month", F.when(F.col("month") == F.col("held"), F.col(value)).alias(value)
    )


def seasonal_parts(series: DataFrame, key: str, value: str) -> DataFrame:
    """Each month's value with its trend, its calendar month's seasonal factor and the value without season.

    The trend is a centred average over twelve months.  A factor is the mean
    ratio of value to trend in a calendar month, scaled so that the twelve
    average 1.  Takes the rows of :func:`every_month`; its windows hold one
    series at a time.
    """
    in_order = Window.partitionBy(key).orderBy("month")
    near = lambda months: in_order.rowsBetween(-months, months)
    ends = F.lag(value, 6).over(in_order) + F.lead(value, 6).over(in_order)
    whole = F.count(value).over(near(6)) == 13
    trends = series.select(
        key,
        F.floor(F.col("month") / 12).cast("int").alias("ano"),
        (F.col("month") % 12 + 1).cast("int").alias("mes"),
        value,
        F.when(whole, (ends / 2 + F.sum(value).over(near(5))) / 12).alias("tendencia"),
    )
    by_month = trends.groupBy(key, "mes").agg(F.avg(F.try_divide(value, "tendencia")).alias("ratio"))
    year = Window.partitionBy(key)
    factor = F.when(F.count("ratio").over(year) == 12, F.try_divide(F.col("ratio"), F.avg("ratio").over(year)))
    factors = by_month.select(key, "mes", factor.alias("fator_sazonal"))
    return trends.join(factors, [key, "mes"]).select(
        key, "ano", "mes", value, "tendencia", "fator_sazonal", F.try_divide(value, "fator_sazonal").alias("ajustado")
    )
