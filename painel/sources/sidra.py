"""Landed statistics-API payloads: decoding, parsing and header roles.

A payload is one JSON array of flat string objects; element 0 is a header
that describes every key (``V`` value, ``DnC``/``DnN`` dimension code/name).
Dimension order differs between payloads, so each payload's roles are found
from its own header descriptions.  Everything after decoding runs as native
expressions: ``from_json`` into ``array<map<string,string>>``, higher-order
functions over the header, and ``posexplode`` of the cells.  A payload is a
single JSON value and cannot be split, so parallelism comes from the number of
payloads.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from painel.functions.batches import in_parts
from painel.functions.text import fold_accents
from painel.schemas import SIDRA_PAYLOAD

GZIP_MAGIC = b"\x1f\x8b"

# Header roles that the survey tables carry.
ROLES = [
    "uf_cod", "uf_nome", "regiao_cod", "regiao_nome", "periodo",
    "sexo_cod", "sexo_nome", "variavel_cod", "variavel_nome",
    "instrucao_cod", "instrucao_nome", "valor",
]


def _inflate(body: bytes | None) -> bytes | None:
    try:
        return None if body is None else gzip.decompress(body)
    except (OSError, EOFError, zlib.error):
        return b""  # not a payload: parsing reports it by its id


@F.arrow_udf(T.BinaryType())
def inflate_gzip(bodies: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Inflate gzip bodies; null for null, empty for a damaged one.

    Spark picks decompression codecs by file extension, and these bodies sit in
    a binary column with or without a ``.gz`` name, so this one step runs in
    Python over Arrow.  Bodies grow many times over, so they are handed on a few
    at a time, not batch by batch.
    """
    for batch in bodies:
        for part in in_parts(_inflate(body.as_py()) for body in batch):
            yield pa.array(part, pa.binary())


def is_gzip(body: Column | str) -> Column:
    """Whether a body starts with the gzip magic bytes."""
    c = F.col(body) if isinstance(body, str) else body
    return F.coalesce(F.substring(c, 1, 2) == F.lit(bytearray(GZIP_MAGIC)), F.lit(False))


def spread(payloads: DataFrame) -> DataFrame:
    """Distribute payloads over tasks by id, before their bodies are decoded.

    A payload is parsed by one task, and a table of payloads often sits in few
    large files; when the scan yields fewer splits than the cluster's
    parallelism, the bodies go to that many tasks, so parsing, the expensive
    part, runs on every core.  Otherwise the shuffle settings give the number.

    Large tables are distributed too: files hold many times their size in
    bodies, and rows wait in memory while gzip bodies are inflated, which does
    not fit beside the columns that a scan holds.
    """
    try:
        parallelism = payloads.sparkSession.sparkContext.defaultParallelism
        splits = payloads.rdd.getNumPartitions()
    except Exception:
        return payloads
    if splits >= parallelism:
        return payloads.repartition("payload_id")
    return payloads.repartition(parallelism, "payload_id")


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``text``, the decoded body, in one pass over the payloads.

    Only gzip bodies cross into Python; for plain ones it gets nulls.
    """
    body = F.col("body")
    inflated = inflate_gzip(F.when(is_gzip(body), body))
    return spread(payloads).withColumn("text", F.decode(F.coalesce(inflated, body), "UTF-8")).drop("body")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Decode and parse each payload: adds ``rows`` (the whole array) and ``header``.

    A body that is not a JSON array, such as a truncated download, fails the
    job with its ``payload_id``.
    """
    rows = F.from_json(F.col("text"), SIDRA_PAYLOAD)
    broken = F.raise_error(F.concat(F.lit("payload does not parse: "), F.col("payload_id").cast("string")))
    parsed = decode_payloads(payloads).withColumn("rows", rows).drop("text")
    return parsed.withColumn("rows", F.coalesce(F.col("rows"), broken)).withColumn("header", F.get(F.col("rows"), 0))


def explode_cells(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per data cell (element 1 onward) with its 1-based ``pos``.

    The header element is not returned; a payload with only a header gives
    no rows.  Repeated cells are kept.
    """
    cells = F.slice(F.col("rows"), 2, F.greatest(F.size("rows") - 1, F.lit(0)))
    return parsed.select(*keep, F.posexplode(cells).alias("pos", "cell")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def role_of_key(key: Column, description: Column) -> Column:
    """The role a header key plays, from its description; null for none.

    Only ``D`` keys are examined, on accent-folded lower-case text, first rule
    wins: state, region, period (code keys only), sex, variable, schooling.
    Code keys (suffix ``C``) give ``<role>_cod``, others ``<role>_nome``.
    ``V`` is the value.
    """
    d = fold_accents(description)
    is_code = key.endswith("C")
    suffix = F.when(is_code, F.lit("_cod")).otherwise(F.lit("_nome"))
    return (
        F.when(key == "V", F.lit("valor"))
        .when(~key.startswith("D"), F.lit(None).cast("string"))
        .when(d.contains("unidade da federacao"), F.concat(F.lit("uf"), suffix))
        .when(d.contains("grande regiao"), F.concat(F.lit("regiao"), suffix))
        .when(is_code & (d.contains("trimestre") | d.startswith("ano ")), F.lit("periodo"))
        .when(d.contains("sexo"), F.concat(F.lit("sexo"), suffix))
        .when(d.contains("variavel"), F.concat(F.lit("variavel"), suffix))
        .when(d.contains("instrucao"), F.concat(F.lit("instrucao"), suffix))
    )


def header_roles(header: Column | str) -> Column:
    """``array<struct<dim, source_key, role>>`` of the header keys that carry a role.

    ``dim`` is the dimension number (0 for ``V``), used to prefer the lowest
    dimension when two keys give one role.
    """
    h = F.col(header) if isinstance(header, str) else header

    def describe(e: Column) -> Column:
        dim = F.coalesce(
            F.regexp_extract(e["key"], r"^D([0-9]+)", 1).try_cast("int"), F.lit(0)
        )
        return F.struct(
            dim.alias("dim"), e["key"].alias("source_key"), role_of_key(e["key"], e["value"]).alias("role")
        )

    described = F.transform(F.map_entries(h), describe)
    return F.filter(described, lambda r: r["role"].isNotNull())


def role_key(roles: Column | str, role: str) -> Column:
    """The header key that carries ``role`` (lowest dimension first), or null."""
    r = F.col(roles) if isinstance(roles, str) else roles
    return F.array_min(F.filter(r, lambda x: x["role"] == F.lit(role)))["source_key"]


def with_role_keys(parsed: DataFrame, roles: list[str] = ROLES) -> DataFrame:
    """Add one ``key_<role>`` column per role, resolved from each payload's header."""
    out = parsed.withColumn("_roles", header_roles("header"))
    for role in roles:
        out = out.withColumn(f"key_{role}", role_key("_roles", role))
    return out.drop("_roles")


def cell_value(key_col: str) -> Column:
    """Value of the cell under the key held in ``key_col`` (null if no such key)."""
    return F.when(F.col(key_col).isNotNull(), F.try_element_at(F.col("cell"), F.col(key_col)))


def read_sidra(payloads: DataFrame) -> DataFrame:
    """One row per data cell of every payload, plain or gzip, header kept aside.

    Output: ``payload_id, tabela_id, pos, n_records, header, cell``;
    ``n_records`` is the array length minus one, the same on all rows of a
    payload.
    """
    parsed = parse_payloads(payloads.select("payload_id", "tabela_id", "body"))
    parsed = parsed.withColumn("n_records", (F.size("rows") - 1).cast("int"))
    cells = explode_cells(parsed, "payload_id", "tabela_id", "n_records", "header")
    return cells.select("payload_id", "tabela_id", "pos", "n_records", "header", "cell")


def resolve_sidra_columns(payloads: DataFrame) -> DataFrame:
    """Per payload and role found, the header key that carries it.

    Output: ``payload_id, tabela_id, role, source_key``.  Works on headers only
    (one per payload), so the grouping is over a handful of rows per payload.
    """
    parsed = parse_payloads(payloads.select("payload_id", "tabela_id", "body"))
    roles = parsed.select(
        "payload_id", "tabela_id", F.explode(header_roles("header")).alias("r")
    )
    return (
        roles.groupBy("payload_id", "tabela_id", F.col("r.role").alias("role"))
        .agg(F.min(F.struct("r.dim", "r.source_key")).alias("best"))
        .select("payload_id", "tabela_id", "role", F.col("best.source_key").alias("source_key"))
    )
