"""Language identification by compression.

For each language, a sample of labelled text becomes the raw-content dictionary
of a zstandard compressor.  A text belongs to the language whose dictionary
compresses it best; when the runner-up is nearly as good, the call is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from painel.session import run_dir
from painel.sources.sinks import materialize

#: Most documents of each language in the training sample, and characters of each document.
SAMPLE_DOCUMENTS = 100
SAMPLE_CHARS = 1_000
#: Most documents of all languages together; with many languages, each has fewer, but one at least.
ALL_DOCUMENTS = 10_000

PIECE_BYTES = 2_048
LEVEL = 6
MIN_MARGIN = 0.005
UNKNOWN = "und"


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """One dictionary per language from a bounded sample of ``labelled`` (see the constants above).

    Rows without key, text or language are left out.  Documents are sampled by
    the hash of their key, so the sample doesn't depend on the order of rows.
    """
    beginning = F.substring(text, 1, SAMPLE_CHARS).alias("text")
    rows = labelled.select(F.col(key).alias("key"), beginning, F.col(lang).alias("lang")).dropna()
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key", "text")
    first = rows.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= SAMPLE_DOCUMENTS)
    # Written, so that the labelled texts are read once, before the languages are counted.
    sample = materialize(labelled.sparkSession, first, f"{run_dir(labelled.sparkSession, 'language')}/sample")
    languages = sample.where("n = 1").count()
    documents = max(1, min(SAMPLE_DOCUMENTS, ALL_DOCUMENTS // max(languages, 1)))
    texts: dict[str, list[str]] = {}
    for row in sample.where(F.col("n") <= documents).dropDuplicates(["lang", "key"]).orderBy("lang", "key").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {name: "\n".join(parts).lower().encode() for name, parts in texts.items()}


class Classifier:
    """Compressors primed with one dictionary per language."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = LEVEL):
        self.names = sorted(dictionaries)
        self.compressors = []
        for name in self.names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.compressors.append(
                zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False, write_dict_id=False)
            )

    def classify(self, text: str | None) -> tuple[str, float]:
        """Best language and by what share of bytes it beats the second; ``und`` without any letter."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        sizes = [sum(len(c.compress(p)) for p in pieces) for c in self.compressors]
        best, second = sorted([*sizes, max(sizes) if len(sizes) > 1 else 2 * sizes[0]])[:2]
        return self.names[sizes.index(best)], 1 - best / second


def identify(
    documents: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """``documents`` with a struct ``language``: ``name``, ``score`` (0 to 1) and ``accepted``.

    Whole texts are compressed, piece by piece.  A null text, or one without a
    letter, is ``und`` and not accepted; neither is a margin below
    ``min_margin``.  Equal sizes go to the language first by name.  A column
    ``language`` of the input is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(dictionaries)

    @F.arrow_udf("struct<name:string,score:double,accepted:boolean>")
    def language(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = Classifier(shared.value)
        for batch in texts:
            calls = [classifier.classify(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([name for name, _ in calls], pa.string()),
                    pa.array([score for _, score in calls], pa.float64()),
                    pa.array([name != UNKNOWN and score >= min_margin for name, score in calls], pa.bool_()),
                ],
                ["name", "score", "accepted"],
            )

    return documents.withColumn("language", language(text))
