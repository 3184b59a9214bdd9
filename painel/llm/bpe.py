"""Byte-pair encoding as a streaming transducer, and its inverse.

The encoder reads a text from left to right and emits a token as soon as no
later byte can change it.  How far it must look ahead follows from the merge
list alone (:func:`sufficient_lookahead`), so a run of a million letters needs
no more working memory than a word.  The decoder turns token bytes into text
with an incremental state machine.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from painel.functions.batches import in_parts
from painel.llm.vocabulary import BoundedCache

#: How byte-level tokenizers cut a text before merging.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
TWO_BLANKS = re.compile(r"\s\s")
BLOCK_CHARS = 1 << 16
WINDOW_BYTES = 512


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: list[int]) -> int:
    """Bytes that must follow a token before it is certain, for merges ``(left, right, merged)`` in rank order.

    ``reach[t]`` is how far right of a token ``t`` the text can still decide
    whether ``t`` stands there once the merges so far are done: ``t`` may lose
    out to a merge with its right neighbour, whose own presence needs its reach.
    """
    reach = [0] * len(lengths)
    for left, right, merged in merges:
        through = max(reach[left], lengths[right] + reach[right])
        reach[merged] = max(reach[merged], reach[right], reach[left] - lengths[right])
        reach[right] = max(reach[right], through - lengths[right])
        reach[left] = through
    return max(reach)


class Transducer:
    """Encoder and decoder for one byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.bytes_of[i] = token.encode() if token in self.special else bytes(map(alphabet.__getitem__, token))
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.byte_id = [vocab[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.rank_of = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.merged = [ab for _, _, ab in merges]
        self.lookahead = sufficient_lookahead(merges, [len(b) for b in self.bytes_of])
        self.cut_special = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self.known = BoundedCache(self._encode_unit, most=200_000)

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply the merge list to one window, lowest rank first, each from left to right."""
        find, none = self.rank_of.get, len(self.merged)
        ranks = [find(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) != none:
            i = ranks.index(rank)
            ids[i : i + 2] = (self.merged[rank],)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = find((ids[i], ids[i + 1]), none)
            if i:
                ranks[i - 1] = find((ids[i - 1], ids[i]), none)
        return ids

    def stream(self, data: bytes, window: int = WINDOW_BYTES) -> Iterator[int]:
        """Token ids of one pre-token, each emitted once the lookahead behind it is read."""
        start, size = 0, window + self.lookahead
        while start < len(data):
            end = min(start + size, len(data))
            settled = end if end == len(data) else end - self.lookahead
            for token in self._merge([self.byte_id[b] for b in data[start:end]]):
                stop = start + len(self.bytes_of[token])
                if stop > settled:
                    break
                yield token
                start = stop
            else:
                continue
            # A single token longer than the window: read on before deciding.
            size = window + self.lookahead if stop - start <= window else size * 2

    def _encode_unit(self, unit: str) -> bytes:
        """Ids of a stretch of text that starts and ends where pre-tokens do."""
        if unit[1:].isalpha() and (unit[0] == " " or unit[0].isalpha()) or len(pieces := PRE_TOKEN.findall(unit)) == 1:
            data = unit.encode()
            if len(data) <= WINDOW_BYTES:
                return array("I", self._merge([self.byte_id[b] for b in data])).tobytes()
            return array("I", self.stream(data)).tobytes()
        return self._encode_units(pieces)

    def _encode_units(self, units: list[str]) -> bytes:
        return b"".join([self.known[u] if len(u) <= 64 else self._encode_unit(u) for u in units])

    def _encode_plain(self, text: str) -> Iterator[bytes]:
        """Encode text without special tokens, block by block.

        A space between two other characters always opens a pre-token, so texts
        are cut there, and the units between such spaces are remembered.
        """
        start = 0
        while start < len(text):
            end = start + BLOCK_CHARS
            while 0 < (end := text.find(" ", end)) and text[end - 1 : end + 2].strip() != text[end - 1 : end + 2]:
                end += 1
            block = text[start:] if end < 0 else text[start:end]
            if "\0" in block or TWO_BLANKS.search(block):
                yield self._encode_units(PRE_TOKEN.findall(block))
            else:
                yield self._encode_units(block.replace(" ", "\0 ").removeprefix("\0").split("\0"))
            start += len(block)

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids of ``text`` in blocks of unsigned 32-bit integers; special tokens in it keep their id."""
        at = 0
        for m in self.cut_special.finditer(text) if self.cut_special else ():
            yield from self._encode_plain(text[at : m.start()])
            yield array("I", [self.special[m[0]]]).tobytes()
            at = m.end()
        yield from self._encode_plain(text[at:] if at else text)

    def decode(self, ids: list[int]) -> Iterator[str]:
        """Text of ``ids`` in blocks; bytes that aren't UTF-8 become replacement characters."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), BLOCK_CHARS):
            yield machine.decode(b"".join(map(self.bytes_of.__getitem__, ids[at : at + BLOCK_CHARS])))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(tokenizer_json: str) -> Transducer:
    """The transducer of a tokenizer, one per worker process."""
    return Transducer(tokenizer_json)


def encoder(documents: DataFrame, tokenizer_json: str):
    """A column function ``text -> array<int>`` of token ids; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = transducer(shared.value)
        for batch in texts:
            for blocks in in_parts(b"".join(coder.encode(text.as_py() or "")) for text in batch):
                ends = array("i", [0])
                for block in blocks:
                    ends.append(ends[-1] + len(block) // 4)
                values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(blocks))])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return encode


def decoder(documents: DataFrame, tokenizer_json: str):
    """A column function ``array<int> -> text``, the inverse of :func:`encoder`; null ids give null."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("string")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = transducer(shared.value)
        for batch in lists:
            texts = (None if not ids.is_valid else "".join(coder.decode(ids.values.to_numpy().tolist())) for ids in batch)
            for part in in_parts(texts):
                yield pa.array(part, pa.string())

    return decode


def encode_documents(documents: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` per document, whole texts; repeated rows are encoded one by one."""
    return documents.select(F.col(key), encoder(documents, tokenizer_json)(F.col(text)).alias("ids"))


def decode_documents(encoded: DataFrame, tokenizer_json: str, ids: str | Column = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``, the text of its ids, in place of any it has."""
    return encoded.withColumn("decoded", decoder(encoded, tokenizer_json)(ids))
