"""Gold reports of the survey: wage gap by state and quarter, women's schooling share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from painel.codes import EDUCATION_SIDRA_TOTAL, FEMALE, HEADCOUNT_VARIABLE, MALE, SURVEY_SENTINELS
from painel.functions.codes import decode_sex, education_from_sidra, state_label
from painel.functions.dates import period_label
from painel.functions.numbers import parse_survey_value, ratio_pct, round_half_even
from painel.operators.aggregate import wage_gap
from painel.operators.window import number_rows, top_k
from painel.plans.survey.silver import survey_cells
from painel.sources.sidra import cell_value

WAGE_TABLE = "5436"
SCHOOLING_TABLE = "7322"


def wage_gap_by_state(
    silver_survey: DataFrame, table: str = WAGE_TABLE, variable: str | None = None
) -> DataFrame:
    """Mean wage per sex and the gap by state and quarter, from the mean-wage table.

    Every variable of the table is pooled unless ``variable`` picks one; rows
    without a value, state or period are left out, rows without a known sex
    are ignored.
    """
    if variable is not None:
        silver_survey = silver_survey.where(F.col("variavel_cod") == variable)
    rows = silver_survey.where(
        (F.col("tabela_id") == table)
        & F.col("valor").isNotNull()
        & F.col("uf_cod").isNotNull()
        & F.col("uf_nome").isNotNull()
        & F.col("periodo").isNotNull()
    )
    out = wage_gap(rows, ["uf_cod", "uf_nome", "periodo"], "sexo", "valor")
    return out.select("uf_cod", "uf_nome", "periodo", "salario_feminino", "salario_masculino", "gap_pct")


def sexes_present(silver_survey: DataFrame, table: str = WAGE_TABLE) -> DataFrame:
    """One row: whether the mean-wage table has any male and any female value."""
    rows = silver_survey.where((F.col("tabela_id") == table) & F.col("valor").isNotNull())
    return rows.agg(
        (F.count_if(F.col("sexo") == MALE) > 0).alias("has_male"),
        (F.count_if(F.col("sexo") == FEMALE) > 0).alias("has_female"),
    )


def wage_gap_extremes(gap_by_state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` state-quarters with the largest gap (null gaps last)."""
    order = [F.col("gap_pct").desc_nulls_last(), F.col("uf_cod").asc(), F.col("periodo").asc()]
    return top_k(gap_by_state, k, order).select(
        "posicao", "uf_cod", "uf_nome", "periodo", "salario_feminino", "salario_masculino", "gap_pct"
    )


def gap_trend(gap_by_state: DataFrame) -> DataFrame:
    """Quarterly gap per state with readable labels, in period order."""
    labelled = gap_by_state.select(
        state_label("uf_cod").alias("uf"),
        "periodo",
        period_label("periodo").alias("periodo_label"),
        "gap_pct",
    )
    per_state = labelled.groupBy("uf", "periodo", "periodo_label").agg(F.avg("gap_pct").alias("gap_pct"))
    return number_rows(per_state, [F.col("periodo").asc(), F.col("uf").asc()]).select(
        "posicao", "uf", "periodo", "periodo_label", "gap_pct"
    )


def female_share_by_education(payloads: DataFrame, table: str = SCHOOLING_TABLE) -> DataFrame:
    """Women's share by schooling level, straight from the regional schooling table's payloads."""
    return female_share_of_cells(survey_cells(payloads.where(F.col("tabela_id") == table)))


def female_share_of_cells(cells: DataFrame) -> DataFrame:
    """Women's share of the headcount by schooling level, summed over all years.

    ``cells`` are those of the schooling table, with their role keys.  The
    value is read without comma conversion (a decimal comma gives null).  A
    level without a female cell is omitted.
    """
    raw = F.trim(cell_value("key_valor"))
    rows = cells.select(
        decode_sex(cell_value("key_sexo_cod"), "sidra").alias("sexo"),
        education_from_sidra(cell_value("key_instrucao_cod")).alias("escolaridade"),
        F.when(~raw.isin(SURVEY_SENTINELS), parse_survey_value(raw, decimal_comma=False)).alias("valor"),
        cell_value("key_variavel_cod").alias("variavel"),
        cell_value("key_instrucao_cod").alias("instrucao"),
    ).where(
        (F.col("variavel") == HEADCOUNT_VARIABLE)
        & (F.col("instrucao") != EDUCATION_SIDRA_TOTAL)
        & F.col("valor").isNotNull()
        & F.col("sexo").isNotNull()
        & F.col("escolaridade").isNotNull()
    )
    sexo = F.col("sexo")
    per_level = rows.groupBy("escolaridade").agg(
        F.sum(F.when(sexo == FEMALE, F.col("valor"))).alias("_f"),
        F.sum("valor").alias("_all"),
        F.count_if(sexo == FEMALE).alias("_n_f"),
    )
    return per_level.where(F.col("_n_f") > 0).select(
        "escolaridade",
        round_half_even(ratio_pct("_f", "_all")).alias("participacao_feminina_pct"),
    )
