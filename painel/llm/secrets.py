"""Secret scanning with a ledger of scanned contents.

Every version of a file or document is addressed by the SHA-256 of its text.
A ledger table remembers which contents were scanned under which rule version,
so a run scans each distinct new text once, however many paths hold it, and a
changed rule rescans contents for that rule alone.  Findings are then joined
back to all paths.  Matching uses Spark's regular expressions only.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm.columns import bind


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters.

    Matches are leftmost and do not overlap; short ones are dropped after
    matching.  Raise ``version`` whenever the rule changes.
    """

    kind: str
    pattern: str
    group: int
    min_chars: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", group=0, min_chars=20),
    # A run of hexadecimal digits is always matched whole, so its least length can stand in the pattern.
    SecretRule("hex", "[0-9a-f]{24,}", group=0, min_chars=24),
)

SPAN = "struct<start:int,rank:int,end:int,secret_start:int,kind:string>"


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of one rule in ``text``: code point offsets, end exclusive, in text order."""

    def placed(found: Column) -> Column:
        gaps = F.split(text, rule.pattern, -1)
        secrets = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

        def step(acc: Column, m: Column) -> Column:
            begin = acc["at"] + F.length(m["gap"])
            end = begin + F.length(m["all"])
            span = F.struct(
                begin.alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                (end - F.length(m["secret"])).alias("secret_start"),
                F.lit(rule.kind).alias("kind"),
            )
            kept = F.when(F.length(m["secret"]) >= rule.min_chars, F.array_append(acc["out"], span))
            return F.struct(end.alias("at"), kept.otherwise(acc["out"]).alias("out"))

        parts = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("all"), secrets.alias("secret"))
        return F.aggregate(parts, start, step, lambda acc: acc["out"])

    return bind(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, F.array().cast(f"array<{SPAN}>")).otherwise(placed(found)),
    )


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    try:
        return spark.read.parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def content_id(text: Column) -> Column:
    """SHA-256 of a text as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def update_ledger(versions: DataFrame, ledger: str, text: str = "text", rules: Iterable[SecretRule] = RULES) -> DataFrame:
    """Scan the contents that ``ledger`` lacks and return the ledger's rows for ``rules``.

    The ledger is a Parquet table at path ``ledger``, created by the first run
    and only appended to: one row per content with the rule versions it was
    scanned for and their spans.  Copies of a text are merged before the
    shuffle, so a text held by a third of all paths costs one scan.
    """
    rules = tuple(rules)
    spark = versions.sparkSession
    keys = F.array(*(F.lit(rule.key) for rule in rules))
    contents = (
        versions.select(content_id(F.col(text)).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .groupBy("blob")
        .agg(F.first("text").alias("text"))
    )
    known = _read_ledger(spark, ledger)
    if known is None:
        unseen = contents.withColumn("unseen", keys)
    else:
        seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        unseen = (
            contents.join(seen, "blob", "left")
            .withColumn("unseen", F.array_except(keys, F.coalesce(F.col("seen"), F.array().cast("array<string>"))))
            .where(F.size("unseen") > 0)
        )
    none = F.array().cast(f"array<{SPAN}>")
    found = [
        F.when(F.array_contains("unseen", rule.key), _spans(F.col("text"), rule, rank)).otherwise(none)
        for rank, rule in enumerate(rules)
    ]
    unseen.select("blob", F.col("unseen").alias("rules"), F.concat(*found).alias("spans")).write.mode("append").parquet(
        ledger
    )
    return spark.read.parquet(ledger).where(F.arrays_overlap("rules", keys))


def findings(versions: DataFrame, ledger: str, text: str = "text", rules: Iterable[SecretRule] = RULES) -> DataFrame:
    """``versions`` with a column ``secret_spans``: every finding in its text, by start, then rule order.

    Null and empty texts have none.  Repeated rows each get their findings.
    A column of that name in ``versions`` is replaced.
    """
    rules = tuple(rules)
    current = F.array(*(F.lit(rule.key) for rule in rules))
    ranks = {rule.kind: rank for rank, rule in enumerate(rules)}
    rank_of = F.create_map(*(F.lit(x) for pair in ranks.items() for x in pair))
    known = (
        update_ledger(versions, ledger, text, rules)
        .where(F.size("spans") > 0)
        .select("blob", F.explode("spans").alias("span"), "rules")
        # A row holds the spans of the rule versions named beside them; older versions of a kind don't count.
        .where(F.exists("rules", lambda r: r.startswith(F.concat("span.kind", F.lit("@"))) & F.array_contains(current, r)))
        .withColumn("span", F.col("span").withField("rank", rank_of[F.col("span.kind")]))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set("span")).alias("secret_spans"))
    )
    here = versions.drop("secret_spans")
    joined = here.select(F.struct("*").alias("row"), content_id(F.col(text)).alias("blob")).join(known, "blob", "left")
    return joined.select(
        "row.*", F.coalesce(F.col("secret_spans"), F.array().cast(f"array<{SPAN}>")).alias("secret_spans")
    )


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with the secret part of every span replaced by ``mark``; overlapping parts become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        fresh = F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, span["secret_start"] - acc["at"]), F.lit(mark)
        )
        return F.struct(
            F.greatest(acc["at"], span["end"]).alias("at"),
            F.when(span["secret_start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"),
        )

    by_secret = F.array_sort(
        spans,
        lambda a, b: F.when(a["secret_start"] < b["secret_start"], -1)
        .when(a["secret_start"] > b["secret_start"], 1)
        .otherwise(b["end"] - a["end"]),
    )
    rest = F.aggregate(
        by_secret, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)
