"""Groups spelling variants: words one edit apart, and the common form each goes back to.

Two words one edit apart are equal outside a short region that holds the edit.
Words equal outside a region meet in one group, so no group exceeds the number
of ways to fill that region.  Its words, sorted by what they hold there, are
scanned for each word with a banded edit matrix: rows of a start shared with the
word before are kept, and words whose start is already two edits away are passed over.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from painel.session import run_dir
from painel.sources.sinks import materialize

#: Code points of a word in which a group of words may differ.
REGION = 3
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 100_000
#: One byte a code point up to U+00FF: letters (A-Z lower-cased) and all from U+00C0 stay, the rest separates words.
LETTERS = bytes(b if b >= 0xC0 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, as Latin-1."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(documents: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts; shorter and rarer words are left out, null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in found]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update([word for word in words_of(text.as_py() or "") if len(word) >= least_letters])
                if len(found) >= COUNTED_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    counts = documents.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def letters_shared(vocabulary: list[str]) -> list[int]:
    """For each word, how many letters at its start it shares with the word before."""
    return [len(commonprefix(pair)) for pair in zip(["", *vocabulary], vocabulary)]


def at_one_edit(word: str, vocabulary: list[str], shared: list[int]) -> Iterator[int]:
    """Positions in the sorted ``vocabulary`` of the words exactly one edit from ``word``.

    A row of the edit matrix belongs to the start of a vocabulary word and holds
    its distances to the starts of ``word`` one letter shorter, as long and one
    longer.  ``shared`` comes from :func:`letters_shared`.
    """
    size, padded = len(word), f"\0{word}\0\0\0"
    rows, at, end = [(2, 0, 1)], 0, len(vocabulary)
    while at < end:
        other, depth = vocabulary[at], min(shared[at], len(rows) - 1)
        del rows[depth + 1 :]
        shorter, same, longer = rows[depth]
        near = True
        while near and depth < len(other):
            letter = other[depth]
            shorter = min(shorter + (padded[depth] != letter), same + 1)
            same = min(same + (padded[depth + 1] != letter), longer + 1, shorter + 1)
            longer = min(longer + (padded[depth + 2] != letter), same + 1)
            rows.append((shorter, same, longer))
            depth += 1
            near = shorter < 2 or same < 2 or longer < 2
        if near and -1 <= size - depth <= 1 and (shorter, same, longer)[size - depth + 1] == 1:
            yield at
        at += 1
        while not near and at < end and shared[at] >= depth:
            at += 1  # this start is two edits away, and so is every word that has it


def _groups(words: DataFrame) -> DataFrame:
    """``words`` once for every group they meet in.

    Words of a group have at most ``size`` letters and are equal outside a
    region, whose letters are ``part``.  A word meets words of its own length,
    and longer ones as the shorter of the two.
    """
    letters = F.length("word")

    def places(size: Column) -> Column:
        def place(region: Column) -> Column:
            start = region * REGION
            inside = F.least(F.lit(REGION), size - start) - (size - letters)
            head, tail = F.substring("word", F.lit(1), start), F.substring("word", start + inside + 1, letters)
            part = F.substring("word", start + 1, inside)
            return F.struct(size.alias("size"), region.alias("region"), F.concat_ws("*", head, tail).alias("rest"), part.alias("part"))

        return F.transform(F.sequence(F.lit(0), F.floor((size - 1) / REGION).cast("int")), place)

    return words.select(F.inline(F.concat(places(letters), places(letters + 1))), "word", "n")


def _pairs(size: int, region: int, parts: list[str], words: list[str]) -> Iterator[tuple[int, int]]:
    """Positions of the words one edit apart in a group, in both orders, each pair in one group only."""
    shared = letters_shared(parts)
    for at, word in enumerate(words):
        if len(word) == size:
            for other in at_one_edit(parts[at], parts, shared):
                if len(words[other]) == size:
                    yield at, other
                # Where letters repeat, several regions may hold the edit: the first difference picks one.
                elif len(commonprefix((word, words[other]))) // REGION == region:
                    yield at, other
                    yield other, at


def near_words(words: DataFrame) -> DataFrame:
    """For each word with any at one edit: how many (``n_near``) and the most frequent of them (``form``, ``form_n``)."""
    group = ["size", "region", "rest"]

    def best_of(size: int, region: int, members: list[tuple[str, str, int]]) -> Iterator[tuple[str, int, str, int]]:
        parts, words, counts = zip(*members)
        found: dict[int, list[int]] = {}
        for at, other in _pairs(size, region, parts, words):
            found.setdefault(at, []).append(other)
        for at, others in found.items():
            best = min(others, key=lambda other: (-counts[other], words[other]))
            yield words[at], len(others), words[best], counts[best]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def found() -> Iterator[tuple[str, int, str, int]]:
            for (size, region, _), members in groupby(rows(), key=itemgetter(0, 1, 2)):
                members = [row[3:] for row in members]
                if len(members) > 1:
                    yield from best_of(size, region, members)

        for rows_out in batched(found(), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows_out)], ["word", "n_near", "form", "form_n"])

    ordered = _groups(words).repartition(*group).sortWithinPartitions(*group, "part")
    found = ordered.mapInArrow(compare, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))
    )


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct ``words`` with their occurrences ``n``.

    A word's form is the most frequent word one edit away (ties: the least in
    code-point order), if that occurs at least ``times`` as often; else null.
    The root is reached by following forms.  ``n_near`` counts all words one edit away.
    """
    spark, folder = words.sparkSession, run_dir(words.sparkSession, "spelling")
    known = materialize(spark, words.where("word is not null").select("word", "n"), f"{folder}/words")
    is_form = F.col("form_n") >= times * F.col("n")
    variants = known.join(near_words(known), "word", "left").select(
        "word",
        F.when(is_form, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    variants = materialize(spark, variants, f"{folder}/variants")
    roots = variants.where("form is not null").select("word", F.col("form").alias("root"))
    # Each round doubles the steps taken; a form is more frequent than its word, so chains end.
    for round_no in range(64):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = materialize(spark, moved, f"{folder}/roots-{round_no}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
