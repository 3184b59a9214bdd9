"""Silver layer of the survey payloads: one typed row per data cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from painel.functions.codes import decode_sex
from painel.functions.numbers import parse_survey_value
from painel.sources.sidra import cell_value, explode_cells, header_roles, parse_payloads, with_role_keys

SURVEY_PREFIX = "pnad_"


def survey_cells(payloads: DataFrame) -> DataFrame:
    """Every data cell of every payload with the header key of each role resolved.

    Roles are found per payload, before the cells are exploded, as
    expressions over that payload's header: no join, no shuffle.
    """
    parsed = parse_payloads(payloads.select("payload_id", "tabela_id", "body"))
    keyed = with_role_keys(parsed)
    keys = [c for c in keyed.columns if c.startswith("key_")]
    return explode_cells(keyed, "payload_id", "tabela_id", *keys)


def landed_cells(landed: DataFrame) -> DataFrame:
    """Landed cells (``pos`` from 1) with their header and the key of each role.

    Headers lie beside the cells at ``pos`` 0, one per payload.
    """
    headers = landed.where(F.col("pos") == 0).select("payload_id", F.col("cell").alias("header"))
    return landed.where(F.col("pos") > 0).join(with_role_keys(headers), "payload_id")


def normalize_survey(payloads: DataFrame) -> DataFrame:
    """Typed survey cells: geography, period, sex, variable, schooling and value.

    Only payloads landed under the survey prefix are read; absent roles give
    null; the value is trimmed, sentinels give null and a decimal comma is
    read as the point.
    """
    return typed_cells(survey_cells(payloads.where(F.col("file_name").startswith(SURVEY_PREFIX))))


def typed_cells(cells: DataFrame) -> DataFrame:
    """The Silver columns of cells whose role keys are resolved."""
    sexo_cod = cell_value("key_sexo_cod")
    return cells.select(
        "payload_id",
        "pos",
        "tabela_id",
        cell_value("key_uf_cod").try_cast("int").alias("uf_cod"),
        cell_value("key_uf_nome").alias("uf_nome"),
        cell_value("key_regiao_cod").try_cast("int").alias("regiao_cod"),
        cell_value("key_regiao_nome").alias("regiao_nome"),
        cell_value("key_periodo").try_cast("int").alias("periodo"),
        sexo_cod.alias("sexo_cod"),
        decode_sex(sexo_cod, "sidra").alias("sexo"),
        cell_value("key_variavel_cod").alias("variavel_cod"),
        cell_value("key_instrucao_cod").alias("instrucao_cod"),
        parse_survey_value(cell_value("key_valor")).alias("valor"),
    )


def census_by_state_sex(landed: DataFrame) -> DataFrame:
    """Typed census cells by state and sex, with each table's own classifications.

    ``classes`` lists the dimensions that are not state, region, period, sex or
    variable, by name; which dimension holds what comes from the payload's header.
    """
    fixed = F.filter(header_roles("header"), lambda r: ~r["role"].startswith("instrucao"))
    number = lambda key: F.regexp_extract(key, "^D([0-9]+)[CN]$", 1)
    dimensions = F.array_distinct(F.transform(F.map_keys("header"), number))
    others = F.filter(dimensions, lambda d: (d != "") & ~F.exists(fixed, lambda r: r["dim"] == d.cast("int")))

    def category(d: Column) -> Column:
        code, name = F.concat(F.lit("D"), d, F.lit("C")), F.concat(F.lit("D"), d, F.lit("N"))
        return F.struct(
            F.try_element_at("header", name).alias("classe"),
            F.try_element_at("cell", code).alias("categoria_cod"),
            F.try_element_at("cell", name).alias("categoria"),
        )

    return landed_cells(landed).select(
        "tabela_id",
        cell_value("key_uf_cod").try_cast("int").alias("uf_cod"),
        cell_value("key_uf_nome").alias("uf_nome"),
        cell_value("key_periodo").try_cast("int").alias("periodo"),
        decode_sex(cell_value("key_sexo_cod"), "sidra").alias("sexo"),
        cell_value("key_variavel_cod").alias("variavel_cod"),
        cell_value("key_variavel_nome").alias("variavel_nome"),
        F.try_element_at("cell", F.lit("MN")).alias("unidade"),
        F.sort_array(F.transform(others, category)).alias("classes"),
        parse_survey_value(cell_value("key_valor")).alias("valor"),
    )
