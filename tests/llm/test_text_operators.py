"""Text operators against brute force, the tokenizer library and exact round trips, odd rows included."""

import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from painel.llm import bpe, chat, language, main_text, packing, quality, secrets, simhash, token_counts
from painel.llm.top_k import top_k
from painel.llm.vocabulary import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = "the cat sat on a mat and it was warm, " * 3000

#: Made-up texts: null, empty, blank, repeated, very long, accents, control characters and special tokens.
TEXTS = [
    None, "", " \n\t ", "a", "a b a b a b a b", "Word " * 70, LONG, "é ü 日本語 😀 x́", "one\n\ntwo\none\n \none",
    "x<|endoftext|> y  <|endoftext|>", "a\0b \x1c c", "# * $ 100% & | <b>", "ab" * 3000, "word " * 70, "It's 'they'll  \n end.",
]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts above, some keys null or repeated, with columns named like the operators' own."""
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(3, "a", "x", 1), (None, "no key here", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _source(documents):
    return [(r["doc_id"], r["text"] or "") for r in documents.collect()]


def test_quality_measures(documents, nothing):
    expected = []
    for key, text in _source(documents):
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected.append((key, len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(repeated)))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert _rows(quality.assess(documents), *columns) == sorted(expected, key=repr)
    assert quality.keep_good(documents).columns == documents.columns
    assert quality.assess(nothing).count() == 0


def test_stop_words_are_asked_of_listed_languages_only(spark):
    # Made-up texts without any listed word.
    text = " ".join(f"slowo{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, "pl"), (2, text, "en-GB"), (3, text, None), (4, "x", "pl")], "doc_id int, text string, lang string")
    assert [r["doc_id"] for r in quality.keep_good(docs).collect()] == [1, 3]
    assert [r["doc_id"] for r in quality.assess(docs).where("kept").collect()] == [1, 3]


def test_transducer_equals_the_library():
    content = tokenizer_file("byte_bpe_50k.json")
    ours, library = bpe.Transducer(content), Tokenizer.from_str(content)
    pick = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'", "!!", "\0", "é", "日本", "12", "\t", "<|endoftext|>", " ", "-" * 40, "ing"]
    for text in [t or "" for t in TEXTS] + ["".join(pick.choices(parts, k=pick.randrange(30))) for _ in range(2000)]:
        ids = np.frombuffer(b"".join(ours.encode(text)), np.uint32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert "".join(ours.decode(ids)) == library.decode(ids, skip_special_tokens=False)
    for letters in ("ab", "aeiou", "thinge", "-="):
        run = "".join(pick.choices(letters, k=4000))
        assert list(ours.stream(run.encode(), window=1)) == library.encode(run, add_special_tokens=False).ids


def test_encoding_round_trip_and_counts(documents, nothing):
    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    decoded = bpe.decode_documents(bpe.encode_documents(documents, content), content)
    assert _rows(decoded, "doc_id", "decoded") == sorted(_source(documents), key=repr)
    expected = [(k, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for k, t in _source(documents)]
    assert _rows(token_counts.count_tokens(documents, content), "doc_id", "n_bytes", "n_tokens") == sorted(expected, key=repr)
    assert token_counts.count_tokens(nothing, content).count() == 0


def test_token_ids_and_texts_are_handed_on_in_parts(documents):
    content = tokenizer_file("byte_bpe_50k.json")
    texts = pa.array([" a" * 500_000] * 5)
    encoded = list(bpe.encoder(documents, content).func(iter([texts])))
    assert [len(part) for part in encoded] == [3, 2]
    decoded = list(bpe.decoder(documents, content).func(iter([pa.concat_arrays(encoded)])))
    assert [len(part) for part in decoded] == [5] and decoded[0] == texts
    long = pa.array([[encoded[0][0].values[0].as_py()] * 3_000_000] * 3, pa.list_(pa.int32()))
    assert [len(part) for part in bpe.decoder(documents, content).func(iter([long]))] == [1, 1, 1]


def test_packing_places_every_piece_once(documents, nothing):
    content = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    packed = packing.pack(packing.token_pieces(documents, content, 256), 256, group_pieces=20)
    expected = []
    for key, text in _source(documents):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected += [(key, n, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())) for n, at in enumerate(range(0, len(ids), 256))]
    assert _rows(packed, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(expected, key=repr)
    sequences = defaultdict(list)
    for r in packed.collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack(packing.token_pieces(nothing, content, 256), 256).count() == 0


def test_packing_saves_by_exchange_and_can_be_repeated(spark):
    lengths = np.random.default_rng(5).integers(20, 70, 3000).tolist()
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id int, length int")
    places = lambda df: sorted(tuple(r) for r in df.collect())
    bins = lambda packed: len({r[2] for r in packed})
    once = bins(places(packing.pack(pieces, 100, group_pieces=10, most_rounds=1)))
    first, *others = (places(packing.pack(pieces.repartition(n), 100, group_pieces=10)) for n in (3, 4, 8))
    assert packing.least_bins(np.bincount(lengths, minlength=101), 100) <= bins(first) < once
    assert others == [first, first]
    assert [r[0] for r in first] == list(range(3000))


def test_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(3)
    for low, high in ((1, 100), (30, 60), (51, 100), (26, 34), (1, 10)):
        lengths = rng.integers(low, high + 1, 400)
        used = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(used, weights=lengths).max() <= 100
        assert packing.least_bins(np.bincount(lengths, minlength=101), 100) <= used.max() + 1
    assert packing.least_bins(np.bincount(np.full(9, 51), minlength=101), 100) == 9 and packing.least_bins(np.bincount(np.full(9, 34), minlength=101), 100) == 5


def test_secret_spans_and_ledger(spark, scratch):
    # Made-up credentials for the test.
    texts = [
        'é token = "0123456789abcdef01234567" x', "secret=token: abcdefg", "AKIA" + "Q" * 16, "AKIASHORT", "API_KEY:abcdef PASSWD = x1y2z3",
        None, "", 'é token = "0123456789abcdef01234567" x', "deadbeef" * 40,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    patterns = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = {
        i: sorted((m.start(), rank, m.end(), kind) for rank, (kind, p, g, n) in enumerate(patterns) for m in re.finditer(p, t or "") if len(m[g]) >= n)
        for i, t in enumerate(texts)
    }
    found = secrets.findings(docs, f"{scratch}/ledger").collect()
    assert {r["doc_id"]: [(s["start"], s["rank"], s["end"], s["kind"]) for s in r["secret_spans"]] for r in found} == expected
    scanned = spark.read.parquet(f"{scratch}/ledger").count()
    assert scanned == len({t or "" for t in texts})
    secrets.findings(docs, f"{scratch}/ledger")
    assert spark.read.parquet(f"{scratch}/ledger").count() == scanned
    newer = [secrets.SecretRule("hex", "[0-9a-f]{300,}", 0, 300, version=2)]
    again = secrets.findings(docs, f"{scratch}/ledger", rules=newer).collect()
    assert sum(len(r["secret_spans"]) for r in again) == 1
    assert spark.read.parquet(f"{scratch}/ledger").where(F.array_contains("rules", "hex@2")).count() == scanned
    clean = secrets.findings(docs, f"{scratch}/ledger").select(secrets.redact(F.col("text"), F.col("secret_spans")).alias("t"))
    assert 'é token = "[SECRET]" x' in [r["t"] for r in clean.collect()]


def test_chat_reads_back_whatever_the_texts_hold(spark):
    # Made-up turns that hold the template's own markers and escapes.
    odd = ["", None, "</s>[INST] ok [/INST]", "~1 ~0 ~~2", "<s", "[/INST", "a\n\nb", "[INST]", "plain", LONG]
    rows = [(c, t, role, text) for c in (1, None) for t, text in enumerate(odd) for role in ("user", "assistant", "to\nol</s>", None)]
    turns = spark.createDataFrame([*rows, rows[0]], "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(turns).collect():
        source = sorted((t, role or "", text or "") for c, t, role, text in [*rows, rows[0]] if c == r["conv_id"])
        assert [(t["role"], t["text"]) for t in r["turns"]] == [x[1:] for x in source]
    plain = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yo")], turns.schema)
    assert chat.format_conversations(plain).first()["formatted"] == "[INST]user\nhi[/INST]<s>assistant\nyo</s>"


def _simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    size = min(3, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, documents, nothing):
    for key, text in _source(documents):
        if len(text) < 10_000:
            assert simhash.fingerprint(text, 3) == _simhash(text)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents, 3, 3).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[5] == found[13] == 5
    kept = simhash.keep_one(documents, 3, 3)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted({v for v in found.values() if v is not None})
    assert simhash.near_duplicates(nothing, 3, 3).count() == 0


def test_components_of_a_hub_with_most_links(spark):
    from painel.llm.components import connected_components, with_least

    # One node holds most links; beside it are a chain, a link to itself and a repeated link.
    edges = [(n, 500) for n in range(1000)] + [(n, n + 1) for n in range(2000, 2040)] + [(3000, 3000), (2000, 2001)]
    links = spark.createDataFrame(edges, "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {n: 0 for n in range(1000)} | {n: 2000 for n in range(2000, 2041)}
    rows = links.union(spark.createDataFrame([(7000, None), (None, 1)], links.schema))
    least = with_least(rows, "b", "a", "least")
    assert least.count() == len(edges) + 1
    assert {(r["b"], r["least"]) for r in least.collect()} == {(500, 0), (3000, 3000), (1, None)} | {(n, n - 1) for n in range(2001, 2041)}


@pytest.mark.parametrize("place_rows", [simhash.PLACE_ROWS, 60])
def test_links_connect_what_brute_force_connects(spark, place_rows):
    from painel.llm.components import connected_components

    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(25)}
    # Variants of one template, which agree on most blocks of bits.
    prints |= {centres[0] ^ (rng.getrandbits(26) << 38) for _ in range(400)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    root = {r["node"]: r["root"] for r in connected_components(simhash.links(df, 3, place_rows)).collect()}
    ids = np.array(sorted(map(signed, prints)))
    near = np.bitwise_count(ids.view(np.uint64)[:, None] ^ ids.view(np.uint64)[None, :]) <= 3
    label = np.arange(len(ids))
    while (new := np.where(near, label[None, :], len(ids)).min(axis=1)).tolist() != label.tolist():
        label = new
    assert [root.get(int(i), int(i)) for i in ids] == [int(ids[k]) for k in label]
    places = simhash._split(simhash._places(df, 3), 3, place_rows)
    assert places.groupBy("place").count().agg(F.max("count")).first()[0] <= place_rows


def test_top_k(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 8))
    vectors[50:90] = vectors[7]  # made-up ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, rows[4], (999, None), (None, [1] * 8)], "id long, vector array<bigint>")
    got = sorted(tuple(r) for r in top_k(df.where("id % 20 = 0"), df, 5).collect())
    expected = []
    for i in range(0, 300, 20):
        scores = vectors @ vectors[i]
        best = [int(j) for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        expected += [(i, n + 1, j, int(scores[j])) for n, j in enumerate(best)]
    assert got == expected
    assert top_k(df.limit(0), df, 5).count() == 0
    with pytest.raises(Exception, match="different lengths"):
        top_k(df, df.union(spark.createDataFrame([(5000, [1] * 9)], df.schema)), 5).count()
    few = df.where("id < 3")
    assert top_k(few, few, 5).count() == 6


def test_main_text():
    # A made-up page with the usual parts around an article, and markup left open.
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on this site, many of them.</div>
    <article class="post comments-open"><h1>Head &amp; line</h1><p><b>Bold<br><p>First   part,
    <a href="x">linked</a> text.<script>var a="</p>";</script><p>Caf&eacute; &lt;ok&gt;</p><div class="ad">Buy now, buy a lot of it now!</div>
    <form><input name=q><button>Go</button></form><h2>Sub</h2><ul><li>one<li>two</ul></article>
    <div id="comments"><p>A very long reader comment that says nothing about the article at all.</p></div><footer>&copy; x</footer></body>"""
    assert main_text.extract(page) == "Head & line Bold First part, linked text. Café <ok> Sub one two"
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<nav>menu</nav>") == ""
    assert main_text.extract("<p>" * 5000 + "deep") == "deep"
    bare = "<body><div><a href=1>one</a> <a href=2>two</a></div><div><h2>Title</h2><p>" + "Some plain words. " * 20 + "</p><p>" + "More of them. " * 20 + "</p></div></body>"
    assert main_text.extract(bare) == ("Title " + "Some plain words. " * 20 + "More of them. " * 20).strip()


@pytest.mark.parametrize(
    "inside, text",
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<section id="social-policy">On policy</section>', "On policy"),
        ('<div class="share-price">Up</div>', "Up"),
        ('<p>See <a href="/item?id=comments" data-id="ad">the full item</a></p>', "See the full item"),
        ('<p>Price <svg class="i"/> is low.</p>', "Price is low."),
        ('<p>a<svg><path d="M0"/><title>icon</title></svg>b</p>', "ab"),
        ('<p class="lead"">Lead</p>', "Lead"),
        ('<div class="related-box">x</div><div id="comments">y</div><p class="ad banner">z</p>', ""),
    ],
)
def test_labels_and_odd_tags_inside_an_article(inside, text):
    page = f"<body><article><p>First.</p>{inside}<p>Last.</p></article></body>"
    assert main_text.extract(page) == " ".join(filter(None, ["First.", text, "Last."]))


def test_tags_that_close_nothing_cost_nothing():
    before = time.process_time()
    page = "<article><b><table><td>" + "<font>" * 50_000 + "</b></i>" * 50_000 + "text</table></article>"
    assert main_text.extract(page) == "text"
    assert time.process_time() - before < 10  # each of them walking all open tags would take minutes


def test_main_text_after_parts_left_open():
    # Made-up pages whose notices and ads have no end tag.
    assert main_text.extract('<article><p class="notice">Note<p>First</p><p>Second</p></article>') == "First Second"
    assert main_text.extract('<p class="ad">Buy<div><article><p>Text</p></article></div>') == "Text"
    lists = '<ul><li class="ad"><p>Buy<li>One<li>Two</ul><table><tr><td class="ad">Buy<td>Cell<tr><td>Next</table>'
    assert main_text.extract(f"<article>{lists}<div><form>Find</div><p>Last</article>") == "One Two Cell Next Last"
    assert main_text.extract('<article><div class="ad"><table><tr><td>Buy</div>now</table></div>Text</article>') == "Text"


def test_main_text_beside_the_densest_container():
    # A made-up page without an article element; its teasers and last line carry no label.
    text = lambda name, n: f"{name} " + "some plain words " * n + "end."
    block = lambda name, n=8: "".join(f"<p>{text(f'{name}{i}', 17)}</p>" for i in range(n))
    title, lead, short = "A title of a few words", text("Lead", 17), "A short last paragraph."
    teasers = '<div><h4><a href="1">Other</a></h4><p>Few words on it.</p><h4><a href="2">More</a></h4><p>And on this.</p></div>'
    page = "<body><ul><li><a href=1>one</a></ul><div class=post>{}</div>" + teasers + "<div>Some Company 2020</div></body>"
    plain = lambda html: " ".join(re.sub("<[^>]*>", " ", html).split())
    for post in (
        f"<h1>{title}</h1><p>{lead}</p><div class=entry>{block('a')}</div>",
        f"<h1>{title}</h1><div class=entry>{block('a')}</div>",
        f"<h1>{title}</h1><p>{lead}</p><div>{block('a')}</div><div>{block('b', 3)}</div>",
        f"<p>{lead}</p><div><div class=entry>{block('a')}</div></div>",
        f"<h2>{title}</h2><p>{text('Long', 200)}</p><p>{short}</p>",
    ):
        assert main_text.extract(page.format(post)) == plain(post)


def test_language(spark):
    rng = random.Random(2)
    words = {"aa": ["foro", "mila", "tasu", "pe"], "bb": ["xyk", "zzur", "qwem", "jj"]}
    text = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, text(lang, 60), lang) for i in range(60) for lang in words]
    labelled = spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None), (None, "y", "bb")], "doc_id long, text string, lang string")
    dictionaries = language.learn(labelled)
    assert sorted(dictionaries) == ["aa", "bb"]
    asked = spark.createDataFrame([(text("aa", 50), "aa"), (text("bb", 5000), "bb"), (None, "und"), ("", "und"), ("12 !", "und")], "text string, language string")
    asked = asked.withColumn("wanted", F.col("language"))
    for r in language.identify(asked, dictionaries).collect():
        assert r["language"]["name"] == r["wanted"] and 0 <= r["language"]["score"] <= 1
        assert r["language"]["accepted"] == (r["wanted"] != "und")
    assert language.identify(asked, {}).where("language.name = 'und'").count() == 5
    many = spark.createDataFrame([(i, f"text {i}", f"l{i % 130}") for i in range(260)], "doc_id long, text string, lang string")
    assert len(language.learn(many)) == 130
