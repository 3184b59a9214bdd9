"""What the queries over whole tables return, against plain Python over the same rows."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from painel.llm import queries
from tests.conftest import data_root

SECRETS = {
    "assign": re.compile(
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A
    ),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


@pytest.fixture(scope="module")
def tables(spark):
    return lambda name: spark.read.parquet(f"{data_root()}/odd/{name}.parquet").collect()


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_scan(spark, odd, tables):
    expected = []
    for r in tables("documents"):
        spans = []
        for order, (kind, pattern) in enumerate(SECRETS.items()):
            found = (m for m in pattern.finditer(r["text"] or "") if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind])
            spans += [(m.start(), order, m.end(), kind) for m in found]
        counts = Counter(kind for *_, kind in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        expected.append((r["doc_id"], *(counts[kind] for kind in SECRETS), _sha(listed)))
    assert sorted(tuple(r)[:5] for r in queries.secret_scan(spark, odd).collect()) == sorted(expected)


def test_nearest_vectors(spark, odd, tables):
    held = {r["vec_id"]: r["embedding"] for r in tables("embeddings") if r["embedding"] is not None}
    usable = {i: v for i, v in held.items() if all(x is not None and np.isfinite(x) for x in v)}
    ids = np.array(sorted(usable))
    vectors = np.floor(64 * np.array([usable[i] for i in ids], np.float64)).astype(np.int64)
    expected = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        expected += [(int(ids[i]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)]
    assert sorted(tuple(r) for r in queries.nearest_vectors(spark, odd).collect()) == sorted(expected)


def test_conversation_digests(spark, odd, tables):
    conversations = {}
    for r in sorted(tables("conversations"), key=lambda r: (r["conv_id"], r["turn"] is None, r["turn"] or 0)):
        conversations.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"] or ""))
    found = {r["conv_id"]: r for r in queries.conversation_digests(spark.read.parquet(f"{odd}/conversations.parquet")).collect()}
    assert found.keys() == conversations.keys()
    for key, turns in conversations.items():
        assert found[key]["n_turns"] == len(turns)
        if None in [t[0] for t in turns] or None in [t[1] for t in turns] or len({t[0] for t in turns}) < len(turns):
            continue  # the order of such turns, or their role, is the operator's own choice
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert found[key]["turns_sha256"] == _sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (found[key]["loss_chars"], found[key]["loss_sha256"]) == (len(learned), _sha(learned))


def test_quality_verdicts(spark, odd, tables):
    failed = {}
    for r in tables("documents"):
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        failed[r["doc_id"]] = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    rows = queries.quality_rules(spark, odd).collect()
    assert {r["doc_id"]: r["base_failed"] for r in rows} == failed
    assert not any(r["kept"] and r["base_failed"] for r in rows)
    assert sum(r["kept"] for r in rows) > 0.8 * sum(not r["base_failed"] for r in rows)


def test_languages_of_held_out_documents(spark, odd, tables):
    source = {r["doc_id"]: r for r in tables("documents")}
    right = []
    for r in queries.document_languages(spark, odd).collect():
        text, label = source[r["doc_id"]]["text"], source[r["doc_id"]]["lang"]
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        if r["held_out"] and label is not None and text and len(text) > 20:
            right.append(r["lang_pred"] == label)
    assert len(right) > 100 and np.mean(right) > 0.95


def test_page_texts(spark, scratch):
    # Made-up pages.
    page = "<body><nav>Menu</nav><article><h1>Title</h1><p>One &amp; two.</p></article><footer>Imprint</footer></body>"
    rows = [(1, "u", page), (2, None, None), (3, "v", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = sorted(tuple(r) for r in queries.page_texts(spark, scratch).collect())
    assert found == [(1, "u", "Title One & two.", 16), (2, None, "", 0), (3, "v", "", 0)]
