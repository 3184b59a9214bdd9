"""Calendar and period expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month; null for an impossible month."""
    m = _c(month)
    return F.when(m.between(1, 12), F.make_date(_c(year), m, F.lit(1)))


def date_key(day: Column | str) -> Column:
    """Integer ``YYYYMMDD`` of a date, computed arithmetically (no time zone)."""
    d = _c(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(year: Column | str, month: Column | str) -> Column:
    """Integer ``YYYYMM01`` of the first day of a month."""
    return date_key(month_start(year, month))


def english_month_name(day: Column | str) -> Column:
    """Full English month name with a capital initial (``'January'``)."""
    names = F.array(*[F.lit(n) for n in (
        "January", "February", "March", "April", "May", "June", "July",
        "August", "September", "October", "November", "December")])
    return F.get(names, F.month(_c(day)) - 1)


def period_label(period: Column | str) -> Column:
    """Quarter code ``YYYYQQ`` as a label: ``202003 -> 'T3 2020'``."""
    p = _c(period)
    return F.format_string("T%d %d", p % 100, F.floor(p / 100).cast("int"))


def expand_period_spec(spec: Column | str) -> Column:
    """Expand a period specification into an ``array<int>`` of periods.

    ``'YYYYQQ-YYYYQQ'`` gives every quarter from the first to the last,
    ``'YYYY-YYYY'`` every year, a comma list its trimmed items in order and a
    single value itself.  A reversed range gives an empty array (``sequence``
    would count down).
    """
    s = F.trim(_c(spec))
    lo = F.split_part(s, F.lit("-"), F.lit(1))
    hi = F.split_part(s, F.lit("-"), F.lit(2))
    is_range = s.rlike(r"^[0-9]+\s*-\s*[0-9]+$")
    lo_i, hi_i = F.trim(lo).cast("int"), F.trim(hi).cast("int")
    quarterly = is_range & (F.length(F.trim(lo)) == 6) & (F.length(F.trim(hi)) == 6)
    # Quarters as a running index year * 4 + quarter - 1, back to YYYYQQ.
    q_lo = F.floor(lo_i / 100) * 4 + lo_i % 100 - 1
    q_hi = F.floor(hi_i / 100) * 4 + hi_i % 100 - 1
    quarters = F.transform(
        F.sequence(q_lo, q_hi),
        lambda q: (F.floor(q / 4) * 100 + q % 4 + 1).cast("int"),
    )
    years = F.sequence(lo_i, hi_i)
    items = F.transform(F.split(s, ","), lambda x: F.trim(x).cast("int"))
    empty = F.array().cast("array<int>")
    return (
        F.when(quarterly, F.when(q_lo <= q_hi, quarters).otherwise(empty))
        .when(is_range, F.when(lo_i <= hi_i, years.cast("array<int>")).otherwise(empty))
        .otherwise(items)
    )
