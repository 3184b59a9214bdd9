"""Lexical search, spelling variants and license scans against brute force, odd rows included."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from painel.llm import lexical, licenses, queries, spelling
from tests.conftest import data_root

CAPITALS = str.maketrans(lexical.CAPITALS, lexical.SMALL)


def _documents(spark, texts):
    """Texts with one key repeated and one missing, and columns named like the operators' own."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, texts[0], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n_words int").repartition(3)


def _ranked(documents, items, k):
    """Every document scored for every item, in plain Python."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(key, Counter(term.findall((text or "").translate(CAPITALS)))) for key, text in documents]
    counts = [(key, c, c.total()) for key, c in counts if c]
    n, length = len(counts), sum(size for _, _, size in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        wanted = term.findall((text or "").translate(CAPITALS))
        for key, c, size in counts:
            m = 75 + 25 * size * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in wanted
            )
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("shard_postings", [1, 200, 10**6])
def test_search_equals_scoring_everything(spark, shard_postings):
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "日本"]
    texts = [" ".join(pick.choices(vocabulary, [1 / (i + 1) for i in range(63)], k=pick.randrange(40))) for _ in range(300)]
    texts += [None, "", " .,;", "W1 w1-W2"] + texts[:40]  # equal texts tie
    items = [(i, texts[i]) for i in range(0, 300, 15)] + [(900, None), (901, "unknown"), (902, "w1 w1 w1 É")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = lexical.search(asked, lexical.index_documents(documents, shard_postings=shard_postings), k=5)
    assert sorted(tuple(r) for r in found.collect()) == sorted(_ranked(enumerate(texts), items, 5))


def test_each_shard_is_a_row_group(spark):
    documents = spark.createDataFrame([(i, f"a b{i}") for i in range(6)], "doc_id long, text string").coalesce(1)
    [path] = lexical.index_documents(documents, shard_postings=4).inputFiles()
    stored = pq.ParquetFile(path.removeprefix("file://")).metadata
    assert [stored.row_group(i).num_rows for i in range(stored.num_row_groups)] == [1, 1, 1]


def test_search_without_documents_or_queries(spark):
    documents = _documents(spark, ["a b", None, "b"])
    index = lexical.index_documents(documents)
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [r["doc_id"] for r in lexical.search(asked, index).collect()] == [0, 0]
    assert lexical.search(asked.limit(0), index).count() == 0
    assert lexical.search(asked, lexical.index_documents(documents.limit(0))).count() == 0


def test_ranked_documents_of_the_tables(spark):
    base = f"{data_root()}/odd"
    rows = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{base}/{name}.parquet").collect()]
    expected = _ranked(rows("documents", "doc_id"), rows("benchmark", "item_id"), 20)
    assert sorted(tuple(r) for r in queries.ranked_documents(spark, base).collect()) == sorted(expected)


def _one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _variants(counts):
    """Word, form, root, occurrences, near words and the form's occurrences, by comparing all pairs."""
    near = {w: [o for o in counts if _one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    out = []
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        out.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(out)


def test_variants_equal_comparing_all_pairs(spark):
    pick = random.Random(7)
    words = {"".join(pick.choices("abé", k=pick.randrange(1, 11))) for _ in range(1500)} | {"aaaaa", "aaaaaa", "aaaa", "z"}
    counts = {word: pick.choice([3, 5, 9, 20, 100, 1000]) for word in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    assert sorted(tuple(r) for r in spelling.group_variants(df).collect()) == _variants(counts)
    assert spelling.group_variants(df.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Hello hello HELLO, wörld×x", None, "", "hello_world 日本hello Ébène ébène", "é" * 6 + " tiny " * 5, "éééééé world 😀world " * 3]
    expected = Counter(w for t in [*texts, texts[0]] for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(CAPITALS)) if len(w) >= 5)
    found = spelling.count_words(_documents(spark, texts), least_letters=5, least_count=2)
    assert {r["word"]: r["n"] for r in found.collect()} == {w: n for w, n in expected.items() if n >= 2}


def test_automaton_knows_every_passage():
    pick = random.Random(2)
    sequences = [[bytes([c]) for c in pick.choices(b"abc", k=pick.randrange(1, 25))] for _ in range(8)]
    automaton, expected = licenses.SuffixAutomaton(sequences), defaultdict(set)
    for number, words in enumerate(sequences):
        for end in range(1, len(words) + 1):
            for start in range(end):
                expected[tuple(words[start:end])].add((number, end))
    for passage, ends in expected.items():
        state = 0
        for word in passage:
            state = automaton.steps[state][word]
        assert automaton.ends[state] == ends
        assert automaton.length[automaton.link[state]] < len(passage) <= automaton.length[state]


def test_phrases_and_notices():
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.NOTICES)
    scan = lambda text: scanner.scan(licenses.words_of(text))
    notices = lambda text: {(s.label, round(s.covered, 2)) for s in scan(text) if not s.phrase}
    for label, text in licenses.NOTICES:
        assert (label, 1.0) in notices(f"some words before. {text} And after.")
    mit = dict(licenses.NOTICES)["mit"]
    assert {s.label for s in scan(mit)} == {"mit"}
    words = mit.split()
    # Made-up damage: a word replaced, words put in between, and half of the notice missing.
    assert notices(" ".join([*words[:30], "changed", *words[31:]])) == {("mit", 0.99)}
    assert notices(" ".join([*words[:30], *["added"] * 20, *words[30:]])) == {("mit", 1.0)}
    assert notices(" ".join(words[: len(words) // 2])) == set()
    assert len([s for s in scan(f"{mit} {mit}") if not s.phrase]) == 2
    found = scan("The MIT License; the Apache License. GNU General Public License, GNU Public License, CC-BY and CC BY")
    assert [(s.label, s.first_word) for s in found if s.phrase] == [("mit", 1), ("apache", 4), ("gpl", 6), ("cc-by", 13), ("cc-by", 16)]


def test_license_scan_of_the_tables(spark):
    base = f"{data_root()}/odd"
    expected = {}
    for r in spark.read.parquet(f"{base}/documents.parquet").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r["text"] or "").translate(CAPITALS))
        places = sorted(
            (at, label)
            for phrase, label in licenses.PHRASES.items()
            for at in range(len(words))
            if words[at : at + phrase.count(" ") + 1] == phrase.split()
        )
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        expected[r["doc_id"]] = (len(words), len(places), *ends, ",".join(sorted({label for _, label in places})))
    for r in queries.license_scan(spark, base).collect():
        assert tuple(r)[1:6] == expected[r["doc_id"]]
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
        assert (r["labels"] == "") == (r["score"] == 0)


def test_license_scan_keeps_odd_rows(spark):
    documents = _documents(spark, ["MIT License", None, "", "x " * 200_000 + "MIT License"])
    found = licenses.scan_licenses(documents)
    assert sorted((r["doc_id"], r["n_words"], len(r["licenses"])) for r in found.collect()) == [
        (0, 2, 1), (0, 2, 1), (1, 0, 0), (2, 0, 0), (3, 200_002, 1)
    ]
    assert licenses.scan_licenses(documents.limit(0)).count() == 0
