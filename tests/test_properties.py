"""Expressions against plain-Python versions over many generated inputs.

Inputs are generated with a fixed seed (made up for the tests) and evaluated in
one Spark job per property.
"""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from painel import functions as fn
from painel.codes import AGE_BANDS, SECTOR_LADDER, SECTOR_OTHER, SURVEY_SENTINELS, UNKNOWN


def _eval(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["out"] for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def expand_spec(spec: str) -> list[int]:
    s = spec.strip()
    m = re.fullmatch(r"(\d+)\s*-\s*(\d+)", s)
    if m and len(m.group(1)) == 6 and len(m.group(2)) == 6:
        lo, hi = int(m.group(1)), int(m.group(2))
        a, b = (lo // 100) * 4 + lo % 100 - 1, (hi // 100) * 4 + hi % 100 - 1
        return [(q // 4) * 100 + q % 4 + 1 for q in range(a, b + 1)]
    if m:
        return list(range(int(m.group(1)), int(m.group(2)) + 1))
    return [int(x.strip()) for x in s.split(",")]


def test_period_specs_match_python(spark):
    rng = random.Random(7)
    specs = []
    for _ in range(300):
        kind = rng.randrange(3)
        if kind == 0:
            y1, y2 = rng.randint(2015, 2026), rng.randint(2015, 2026)
            specs.append(f"{y1}{rng.randint(1, 4):02d}-{y2}{rng.randint(1, 4):02d}")
        elif kind == 1:
            specs.append(f"{rng.randint(2010, 2030)}-{rng.randint(2010, 2030)}")
        else:
            specs.append(",".join(str(rng.randint(2000, 2030)) for _ in range(rng.randint(1, 4))))
    assert _eval(spark, specs, "string", fn.expand_period_spec) == [expand_spec(s) for s in specs]


def python_sector(code):
    try:
        d = int(code[:2])
    except (ValueError, TypeError):
        return UNKNOWN
    for op, bound, label in SECTOR_LADDER:
        if (d <= bound) if op == "le" else (d == bound):
            return label
    return SECTOR_OTHER


def test_industry_ladder_matches_python(spark):
    rng = random.Random(11)
    alphabet = "0123456789 +-X.a"
    codes = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(600)]
    codes += [f"{d:02d}{rng.randint(0, 99999):05d}" for d in range(100)]
    assert _eval(spark, codes, "string", fn.industry_section) == [python_sector(c) for c in codes]


def python_band(age):
    if age is None or age <= 0 or age > 120:
        return None
    return next(label for upper, label in AGE_BANDS if age <= upper)


def test_age_bands_match_python(spark):
    ages = list(range(-5, 130)) + [None]
    assert _eval(spark, ages, "int", fn.age_band) == [python_band(a) for a in ages]


def python_value(text):
    if text is None:
        return None
    t = text.strip()
    if t in SURVEY_SENTINELS:
        return None
    t = t.replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t) else None


def test_survey_values_match_python(spark):
    rng = random.Random(5)
    alphabet = "0123456789,.- XxCNa"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(800)] + [None]
    assert _eval(spark, values, "string", fn.parse_survey_value) == [python_value(v) for v in values]


def test_rounding_matches_numpy(spark):
    rng = random.Random(3)
    values = [rng.uniform(-1000, 1000) for _ in range(500)] + [round(rng.uniform(-10, 10), 3) for _ in range(500)]
    expected = [float(np.round(v, 2)) + 0.0 for v in values]
    assert _eval(spark, values, "double", fn.round_half_even) == expected
