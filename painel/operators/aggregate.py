"""Aggregation operators: two-class summaries, wage gaps, regression, spread.

All are single ``groupBy`` plans: Spark aggregates partially on the map side,
shuffles one row per group and partition, and finishes on the reduce side, so
a hot key (one state or occupation holding a third of the rows) costs no more
than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from painel.codes import FEMALE, MALE
from painel.functions.numbers import gap_pct, ratio_pct, round_half_even


def sum_or_zero(col: Column | str) -> Column:
    """Sum that skips nulls and is 0 when a group has no value."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def sum_where(cond: Column, col: Column | str) -> Column:
    """Sum over the rows where ``cond`` holds; 0 when none has a value."""
    return sum_or_zero(F.when(cond, F.col(col) if isinstance(col, str) else col))


def wage_gap(
    df: DataFrame,
    keys: Sequence[str],
    sex_col: str,
    wage_col: str,
) -> DataFrame:
    """Mean wage per sex and the gap relative to the female mean, per group.

    Rows whose sex is neither label are ignored; a group is kept when it has a
    row of either sex.  ``gap_pct`` is rounded to 2 places, halves to even, and
    is null when a sex is absent or the female mean is 0. 
    """
    sex = F.col(sex_col)
    out = (
        df.where(sex.isin(MALE, FEMALE))
        .groupBy(*keys)
        .agg(
            F.avg(F.when(sex == FEMALE, F.col(wage_col))).alias("salario_feminino"),
            F.avg(F.when(sex == MALE, F.col(wage_col))).alias("salario_masculino"),
        )
    )
    return out.withColumn(
        "gap_pct", round_half_even(gap_pct("salario_masculino", "salario_feminino"))
    )


def sex_breakdown(
    df: DataFrame,
    keys: Sequence[str],
    sex_col: str,
    value_col: str,
    with_gap: bool = False,
) -> DataFrame:
    """Per group and sex: rows, mean value, rows of both sexes and the sex's share.

    One aggregation per group computes both sexes side by side; the result is
    then unstacked into one row per sex present.  This replaces an aggregate,
    a second aggregate for the group total and a join (or a window, which
    would shuffle again).  With ``with_gap`` the group's wage gap (rounded) is
    repeated on both rows.
    """
    sex = F.col(sex_col)
    value = F.col(value_col)
    wide = df.groupBy(*keys).agg(
        F.count_if(sex == MALE).alias("_n_m"),
        F.avg(F.when(sex == MALE, value)).alias("_avg_m"),
        F.count_if(sex == FEMALE).alias("_n_f"),
        F.avg(F.when(sex == FEMALE, value)).alias("_avg_f"),
    )
    total = F.col("_n_m") + F.col("_n_f")
    gap = round_half_even(gap_pct("_avg_m", "_avg_f"))

    def part(label: str, n: str, avg: str) -> Column:
        fields = [
            F.lit(label).alias("sexo"),
            F.col(n).alias("n_vinculos"),
            F.col(avg).alias("salario_medio"),
            total.alias("total_vinculos"),
            round_half_even(ratio_pct(F.col(n), total)).alias("share_pct"),
        ]
        if with_gap:
            fields.append(gap.alias("gap_pct"))
        return F.struct(*fields)

    both = F.filter(
        F.array(part(MALE, "_n_m", "_avg_m"), part(FEMALE, "_n_f", "_avg_f")),
        lambda s: s["n_vinculos"] > 0,
    )
    return wide.select(*keys, F.inline(both))


def least_squares(df: DataFrame, y: str, x: str) -> DataFrame:
    """Ordinary least-squares line ``y = intercept + slope * x`` with its fit.

    One row: ``n`` points (both values present), ``slope``, ``intercept`` and
    ``r2``.  The line is null when fewer than two points or all ``x`` are
    equal; ``r2`` is also null when all ``y`` are equal.
    """
    pts = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    vx, vy = F.var_pop(F.col(x)), F.var_pop(F.col(y))
    ok = (F.count(F.lit(1)) >= 2) & (vx > 0)
    return pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(ok, F.regr_slope(F.col(y), F.col(x))).alias("slope"),
        F.when(ok, F.regr_intercept(F.col(y), F.col(x))).alias("intercept"),
        F.when(ok & (vy > 0), F.regr_r2(F.col(y), F.col(x))).alias("r2"),
    )


def coefficient_of_variation(col: Column | str) -> Column:
    """Sample standard deviation over mean; null under two values or a zero mean."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) >= 2, F.try_divide(F.stddev_samp(c), F.avg(c)))


def rounded_mean(col: Column | str) -> Column:
    """Mean rounded to 2 places, halves to even; null when no value is present."""
    return round_half_even(F.avg(col))


def mean_of_rounded(col: Column | str) -> Column:
    """Mean, to 2 places, of values that already have 2 places, such as percentages.

    The values are summed as whole hundredths and the quotient is rounded with
    integer arithmetic, halves to even, so a half-way mean doesn't depend on
    the order in which partitions are summed.  Null when no value is present.
    """
    hundredths = F.rint((F.col(col) if isinstance(col, str) else col) * 100).cast("decimal(38,0)")
    total = F.sum(hundredths)
    n = F.when(F.count(hundredths) > 0, F.count(hundredths)).cast("decimal(38,0)")
    rest = F.pmod(total, n)
    whole = ((total - rest) / n).cast("decimal(38,0)")
    up = F.when(rest * 2 > n, 1).when(rest * 2 == n, F.pmod(whole, F.lit(2))).otherwise(0)
    return (whole + up).cast("double") / F.lit(100.0) + F.lit(0.0)
