"""Quality rules: thresholds over text measures, evaluated in one projection.

Every measure is a Spark expression over the whole text, so a rule table
compiles into a single boolean column and needs no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from painel.llm.columns import BLANKS, bind, words_of

SYMBOLS = "#*$%&|<>"

#: Very frequent function words by language; texts in others, or without a label, needn't hold any.
STOP_WORDS = {
    "en": "a an and are as at be by for from in is it of on or that the this to was with",
    "fr": "au avec dans de des du elle en est et il la le les ne par pas pour que qui sur un une",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "con de del el en es la las lo los no para por que se su un una y",
}


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; a missing bound always holds."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Length, symbol, stop-word and line-ratio limits for running text.
RULES = (
    Rule("n_words", low=50),
    Rule("mean_word_chars", low=2, high=12),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.06),
    Rule("repeated_line_share", high=0.5),
    Rule("repeated_word_share", high=0.5),
)


def _beside_equal(ranked: Column, value: Callable[[Column], Column], keep: Callable[[Column], Column]) -> Column:
    """``keep(x)`` for the elements of a sorted array whose ``value`` a neighbour shares."""
    twin = F.transform(
        ranked,
        lambda x, i: F.when(
            value(x).eqNullSafe(value(F.get(ranked, i - 1))) | value(x).eqNullSafe(value(F.get(ranked, i + 1))), keep(x)
        ),
    )
    return F.filter(twin, lambda x: x.isNotNull())


def _repeated_window_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice.

    Windows are compared by 64-bit hash.  Sorting puts equal windows side by
    side, so the cost is that of a sort, whatever the text repeats.  A first
    sort, of plain integers made of half the hash and the position, leaves the
    few windows that the exact second one has to compare.
    """
    half = F.lit(1 << 32)

    def candidates(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda h, i: F.shiftleft(F.shiftright(h, 32), 32) + i)
        return bind(
            F.sort_array(packed),
            lambda x: F.transform(
                _beside_equal(x, lambda p: F.shiftright(p, 32), lambda p: F.pmod(p, half).cast("int")),
                lambda at: F.struct(F.get(hashes, at).alias("h"), at.alias("at")),
            ),
        )

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    repeated = bind(
        F.sort_array(bind(windows, candidates)), lambda x: _beside_equal(x, lambda p: p["h"], lambda p: p["at"])
    )
    return bind(F.sort_array(repeated), covered)


def measures(text: Column) -> Column:
    """Struct of the counts and ratios of one text; all zero for a null or blank text."""
    text = F.coalesce(text, F.lit(""))

    def measured(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
        stop = {w for line in STOP_WORDS.values() for w in line.split()}
        stop = sorted(stop | {w.capitalize() for w in stop} | {w.upper() for w in stop})
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("lines"),
            _repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(stop))).alias("n_stop"),
        )

    def ratios(m: Column) -> Column:
        n_dup = m["lines"]["n"] - m["lines"]["d"]
        share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
        return F.struct(
            *(m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols")),
            n_dup.cast("long").alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"),
            share(m["word_chars"], m["n_words"]).alias("mean_word_chars"),
            share(m["n_symbols"], m["n_words"]).alias("symbols_per_word"),
            share(m["n_stop"], m["n_words"]).alias("stop_word_share"),
            share(n_dup, m["lines"]["n"]).alias("repeated_line_share"),
            share(m["n_repeat_words"], m["n_words"]).alias("repeated_word_share"),
        )

    return bind(bind(words_of(text), measured), ratios)


def _has_stop_words(documents: DataFrame, lang: str) -> Column:
    """Whether the stop-word limit applies: only where a label tells that the language has a list."""
    if lang not in documents.columns:
        return F.lit(False)
    label = F.lower(F.regexp_extract(F.col(lang).cast("string"), "^[A-Za-z]*", 0))
    return F.coalesce(label.isin(*STOP_WORDS), F.lit(False))


def passes(measured: Column, rules: Iterable[Rule], has_stop_words: Column) -> Column:
    """The rule table as one boolean over a :func:`measures` struct."""
    verdict = F.lit(True)
    for rule in rules:
        value = measured[rule.measure]
        if rule.low is not None:
            enough = value >= rule.low
            verdict = verdict & (enough | ~has_stop_words if rule.measure == "stop_word_share" else enough)
        if rule.high is not None:
            verdict = verdict & (value <= rule.high)
    return verdict


def assess(
    documents: DataFrame, key: str = "doc_id", text: str = "text", rules: Iterable[Rule] = RULES, lang: str = "lang"
) -> DataFrame:
    """One row per document: ``key``, every measure and ``kept``.

    Null and blank texts measure zero and fail the length rule.  Repeated rows
    are judged one by one.  ``lang``, where there is such a column, tells whether
    the stop-word limit applies; other columns play no part.
    """
    rules = tuple(rules)
    measured = documents.select(F.col(key).alias("key"), measures(F.col(text)).alias("m"), _has_stop_words(documents, lang).alias("listed"))
    return measured.select(F.col("key").alias(key), "m.*", passes(F.col("m"), rules, F.col("listed")).alias("kept"))


def keep_good(documents: DataFrame, text: str = "text", rules: Iterable[Rule] = RULES, lang: str = "lang") -> DataFrame:
    """The documents that pass every rule, with their columns as they are."""
    return documents.where(bind(measures(F.col(text)), lambda m: passes(m, rules, _has_stop_words(documents, lang))))
