"""License scans with one suffix automaton over all license texts.

A document's words stream through the automaton, which tells at every word how
long a passage ending there stands in some license text.  Long passages are
chained in the order of the license text they come from; a chain that covers
enough of that text is reported with its place in the document.  Short phrases,
such as a license's name, are reported where they stand in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Labels and the notices that grant each license, as published by its authors.
NOTICES = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
        " notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with"
        " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by"
        " applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS,"
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language"
        " governing permissions and limitations under the License.",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later"
        " version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
        " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more"
        " details.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met: Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,"
        " this list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
        " distribution.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
]

#: Shortest passage of a notice that counts, in words; shorter notices belong among the phrases.
PASSAGE_WORDS = 6
#: Most words between two passages of one chain, in the document.
GAP_WORDS = 30
#: Least share of a notice's words that a chain must cover.
COVERED = 0.7

#: Bytes of UTF-8 text to bytes of words: small letters, digits and all beyond ASCII stay, A-Z are lower-cased.
WORD_BYTES = bytes(
    b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)
SPANS = pa.list_(
    pa.struct(
        [("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("covered", pa.float64())]
    )
)


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII, as UTF-8."""
    return text.encode().translate(WORD_BYTES).split()


class SuffixAutomaton:
    """All passages of several word sequences, each state standing for passages with the same ends.

    ``steps`` are the transitions by word, ``link`` the state of the longest
    shorter suffix that ends in more places, ``length`` the longest passage of a
    state and ``ends`` its places, as (sequence, words up to the end).
    """

    def __init__(self, sequences: list[list[bytes]]):
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words, 1):
                last = self._append(last, word)
                self.ends[last].add((number, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _suffix_by(self, state: int, word: bytes, new: int | None) -> int:
        """The state of the longest suffix of ``state`` that ``word`` extends, split off if it holds longer passages.

        On the way, suffixes that had no step for ``word`` get one to ``new``.
        """
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state < 0:
            return 0
        reached = self.steps[state][word]
        if self.length[reached] == self.length[state] + 1:
            return reached
        part = self._state(self.length[state] + 1, dict(self.steps[reached]), self.link[reached])
        self.link[reached] = part
        while state >= 0 and self.steps[state].get(word) == reached:
            self.steps[state][word] = part
            state = self.link[state]
        return part

    def _append(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:  # an earlier sequence holds this passage
            return self._suffix_by(last, word, None)
        new = self._state(self.length[last] + 1, {}, 0)
        self.link[new] = self._suffix_by(last, word, new)
        return new


class Span(NamedTuple):
    """A license found in a document, from its first word to before ``end_word``."""

    label: str
    phrase: bool
    first_word: int
    end_word: int
    covered: float


@dataclass
class _Chain:
    """Passages of one notice in order: their place in the document, their end in the notice, the words covered."""

    first: int
    end: int
    notice_end: int
    covered: int


class LicenseScanner:
    """Finds phrases and notices in streams of words."""

    def __init__(self, phrases: Mapping[str, str], notices: list[tuple[str, str]]):
        sequences = [words_of(text) for text in (*phrases, *(text for _, text in notices))]
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.sizes = [len(words) for words in sequences]
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton(sequences)
        states = range(1, len(self.automaton.link))
        endings = {state: [n for n in range(self.n_phrases) if self._ends_with(state, n)] for state in states}
        self.phrases_at = {state: found for state, found in endings.items() if found}

    def _ends_with(self, state: int, phrase: int) -> bool:
        """Whether the longest passage of ``state`` ends with the whole phrase."""
        automaton, size = self.automaton, self.sizes[phrase]
        while automaton.length[automaton.link[state]] >= size:
            state = automaton.link[state]
        return automaton.length[state] >= size and (phrase, size) in automaton.ends[state]

    def scan(self, words: list[bytes]) -> list[Span]:
        """All phrases, and all notices covered well enough, by their place."""
        steps, link, lengths, phrases_at = self.automaton.steps, self.automaton.link, self.automaton.length, self.phrases_at
        spans, passages = [], []
        state = length = 0  # the longest passage that ends here
        for at, word in enumerate(words):
            if word not in steps[state]:
                if length >= PASSAGE_WORDS:
                    passages += self._places(at, length, state)
                while state and word not in steps[state]:
                    state = link[state]
                    length = lengths[state]
                if word not in steps[state]:
                    continue
            state = steps[state][word]
            length += 1
            if state in phrases_at:
                for phrase in phrases_at[state]:
                    size = self.sizes[phrase]
                    if size <= length:
                        spans.append(Span(self.labels[phrase], True, at + 1 - size, at + 1, 1.0))
        if length >= PASSAGE_WORDS:
            passages += self._places(len(words), length, state)
        if passages:
            spans += self._notices(sorted(passages))
        return sorted(spans, key=lambda span: (span.first_word, span.end_word, span.label))

    def _places(self, end: int, length: int, state: int) -> Iterator[tuple[int, int, int, int]]:
        """Notice, start in the document, start in the notice and length, for each place of a passage that can't grow."""
        for number, notice_end in self.automaton.ends[state]:
            if number >= self.n_phrases:
                yield number, end - length, notice_end - length, length

    def _notices(self, passages: list[tuple[int, int, int, int]]) -> Iterator[Span]:
        """The notices that chains of passages cover well enough, without overlaps between spans of one notice."""
        for number, places in groupby(passages, key=itemgetter(0)):
            size, free_from = self.sizes[number], 0
            covering = [chain for chain in _chains(places) if chain.covered >= COVERED * size]
            for chain in sorted(covering, key=lambda c: (c.first, -c.covered)):
                if chain.first >= free_from:
                    free_from = chain.end
                    yield Span(self.labels[number], False, chain.first, chain.end, chain.covered / size)


def _chains(places: Iterator[tuple[int, int, int, int]]) -> Iterator[_Chain]:
    """For each passage of one notice, in document order, the chain ending there that covers most of the notice."""
    within_reach: list[_Chain] = []
    for _, first, notice_first, length in places:
        within_reach = [chain for chain in within_reach if first - chain.end <= GAP_WORDS]
        best = _Chain(first, first + length, notice_first + length, length)
        for chain in within_reach:
            overlap = max(chain.end - first, chain.notice_end - notice_first, 0)
            if overlap < length and chain.covered + length - overlap > best.covered:
                best = _Chain(chain.first, first + length, notice_first + length, chain.covered + length - overlap)
        within_reach.append(best)
        yield best


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key``, ``n_words`` and ``licenses`` of every document: phrases and notices with their places.

    One row per input row, repeated and null keys included; a null or empty text
    has no words and no licenses.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, notices)
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or "")
                sizes.append(len(words))
                found.append([span._asdict() for span in scanner.scan(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, SPANS)], ["key", "n_words", "licenses"]
            )

    spans = "array<struct<label:string,phrase:boolean,first_word:bigint,end_word:bigint,covered:double>>"
    return source.mapInArrow(scan, f"key {key_type}, n_words bigint, licenses {spans}").withColumnRenamed("key", key)
