"""Code-decoding expressions built from the tables in :mod:`painel.codes`.

All are native Spark expressions (map lookups and ``CASE`` chains), so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from painel import codes


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _lookup(mapping: dict, key: Column, key_type: str) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k).cast(key_type), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key.cast(key_type))


def decode_sex(col: Column | str, source: str) -> Column:
    """Sex code of a source system (``'caged'``, ``'rais'``, ``'sidra'``) -> label.

    Codes outside the source's list, and nulls, give null.
    """
    mapping = codes.SEX_CODES[source]
    key_type = "string" if source == "sidra" else "int"
    return _lookup(mapping, _c(col), key_type)


def age_band(col: Column | str) -> Column:
    """Right-closed age band; null for a null age, ages <= 0 and ages > 120."""
    age = _c(col)
    expr = None
    for upper, label in codes.AGE_BANDS:
        cond = age <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(age > codes.AGE_MIN_EXCLUSIVE, expr)


def education_from_rais(col: Column | str) -> Column:
    """Job-stock schooling code -> level label; other codes give null."""
    return _lookup(codes.EDUCATION_RAIS, _c(col), "int")


def education_from_sidra(col: Column | str) -> Column:
    """Survey schooling code -> level label; other codes give null."""
    return _lookup(codes.EDUCATION_SIDRA, _c(col), "string")


def education_rank(col: Column | str) -> Column:
    """1-based position of a level label in the schooling order, null if absent."""
    levels = F.array(*[F.lit(x) for x in codes.EDUCATION_ORDER])
    return F.nullif(F.array_position(levels, _c(col)), F.lit(0)).cast("int")


def leading_int(col: Column | str, width: int = 2) -> Column:
    """The first ``width`` characters read as an integer, as Python ``int()`` would.

    Surrounding spaces and a sign are allowed; anything else gives null.
    """
    head = F.substring(_c(col), 1, width)
    return F.when(head.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(head).try_cast("int"))


def _is_digit(ch: Column) -> Column:
    return (F.length(ch) == 1) & (ch >= F.lit("0")) & (ch <= F.lit("9"))


def industry_division(col: Column | str) -> Column:
    """Two-digit industry division of a subclass code, null if unreadable.

    Codes almost always start with two digits, which are read arithmetically;
    only other prefixes (a sign, a space, a one-character code) take the
    general parse.
    """
    c = _c(col)
    first, second = F.substring(c, 1, 1), F.substring(c, 2, 1)
    fast = (F.ascii(first) - 48) * 10 + (F.ascii(second) - 48)
    return F.when(_is_digit(first) & _is_digit(second), fast).otherwise(leading_int(c, 2)).cast("int")


def sector_of_division(division: int) -> str:
    """Sector of one division by the ladder (first rung whose test holds)."""
    for op, bound, label in codes.SECTOR_LADDER:
        if (division <= bound) if op == "le" else (division == bound):
            return label
    return codes.SECTOR_OTHER


def industry_section(col: Column | str, pad: bool = False) -> Column:
    """Economic sector of an industry subclass code by the sector ladder.

    An unreadable prefix gives ``'Desconhecido'``.  A code that lost its leading
    zero is filed by its (wrong) two-digit prefix, as the ladder prescribes;
    with ``pad`` an all-digit code shorter than seven digits is first
    left-padded with zeros, restoring that zero.  Divisions 0-99 are looked up in an array generated from the ladder (one
    index per row instead of up to twenty comparisons); a negative division
    (a signed one-digit prefix) falls on the first rung.
    """
    c = _c(col)
    if pad:
        c = F.when(c.rlike("^[0-9]{1,6}$"), F.lpad(c, 7, "0")).otherwise(c)
    d = industry_division(c)
    by_division = F.array(*[F.lit(sector_of_division(i)) for i in range(100)])
    return (
        F.when(d.isNull(), F.lit(codes.UNKNOWN))
        .when(d < 0, F.lit(sector_of_division(-1)))
        .otherwise(F.get(by_division, d))
    )


def state_label(col: Column | str) -> Column:
    """Readable name of a labour-report state code, else the code as text."""
    code = _c(col)
    return F.coalesce(_lookup(codes.STATE_NAMES, code, "int"), code.cast("string"))


def season(col: Column | str) -> Column:
    """Southern-hemisphere season of a month number; null for a bad month."""
    return _lookup(codes.SEASONS, _c(col), "int")


def month_abbrev_pt(col: Column | str) -> Column:
    """Portuguese month abbreviation of a month number; null for a bad month."""
    return _lookup({i + 1: n for i, n in enumerate(codes.MONTHS_PT)}, _c(col), "int")
