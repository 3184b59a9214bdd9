"""Chat formatting that reads back exactly.

A conversation becomes one string.  Turns to learn from are written as
``<s>role\\ntext</s>``, all others as ``[INST]role\\ntext[/INST]``.  A
deterministic parser reads the string back; a turn whose text or role does not
survive that round trip is escaped, and the whole conversation is checked once
more.  Everything is a Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from painel.llm.columns import bind

ASK, ASKED, ANSWER, ANSWERED = "[INST]", "[/INST]", "<s>", "</s>"

#: Escapes inside texts.  The tilde comes first when escaping and last when reading back.
ESCAPES = (("~", "~0"), (ASK, "~1"), (ASKED, "~2"), (ANSWER, "~3"), (ANSWERED, "~4"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "~5"))

TURN = r"(?s)(?:\[INST\]|<s>)(.*?)(?:\[/INST\]|</s>)"


def _escape(text: Column, escapes: Iterable[tuple[str, str]]) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _write(role: Column, text: Column, learned: Column) -> Column:
    return F.concat(
        F.when(learned, ANSWER).otherwise(ASK), role, F.lit("\n"), text, F.when(learned, ANSWERED).otherwise(ASKED)
    )


def parse(formatted: Column) -> Column:
    """Turns of a formatted conversation: ``array<struct<role, text, learned>>``, in order."""
    bodies = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    wholes = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0))

    def turn(m: Column) -> Column:
        cut = F.locate("\n", m["body"])
        return F.struct(
            _unescape(F.substring(m["body"], F.lit(1), cut - 1), ROLE_ESCAPES).alias("role"),
            _unescape(F.substring(m["body"], cut + 1, F.length(m["body"])), ESCAPES).alias("text"),
            m["whole"].startswith(ANSWER).alias("learned"),
        )

    return F.transform(F.arrays_zip(bodies.alias("body"), wholes.alias("whole")), turn)


def format_turn(role: Column, text: Column, learned: Column) -> Column:
    """One formatted turn: as it stands if it reads back the same, escaped otherwise."""
    source = F.array(F.struct(role.alias("role"), text.alias("text"), learned.alias("learned")))
    return bind(
        _write(role, text, learned),
        lambda plain: F.when(parse(plain) == source, plain).otherwise(
            _write(_escape(role, ROLE_ESCAPES), _escape(text, ESCAPES), learned)
        ),
    )


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``turns``, the turns read back from it.

    Rows are ordered by ``turn`` (null first), equal turns by role and text;
    repeated rows stay.  Null texts and roles are empty.  Rows without a
    ``conv_id`` form one conversation.  The job fails if a conversation does
    not read back as its source.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    learned = role == learned_role
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"), role.alias("role"), text.alias("text"), format_turn(role, text, learned).alias("as")
        ).alias("row"),
    )
    source = F.transform(
        "rows",
        lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"), (r["role"] == learned_role).alias("learned")),
    )
    formatted = (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select("conv_id", source.alias("source"), F.array_join(F.transform("rows", lambda r: r["as"]), "").alias("formatted"))
        .select("*", parse(F.col("formatted")).alias("turns"))
    )
    failure = F.raise_error(F.concat(F.lit("conversation does not read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
    return formatted.select(
        "conv_id", "formatted", F.when(F.col("turns") == F.col("source"), F.col("turns")).otherwise(failure).alias("turns")
    )
