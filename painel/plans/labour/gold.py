"""Gold reports of the job-flow and job-stock records.

Each report is one aggregation over Silver rows.  Spark aggregates partially
before the shuffle, so a state or occupation holding a third of all rows
sends one partial row per task, not its rows.  Shares and gaps that need both
sexes are computed in that same aggregation (see
:func:`painel.operators.aggregate.sex_breakdown`), never by a second
aggregate and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from painel.codes import EDUCATION_ORDER, FEMALE, MALE
from painel.functions.codes import education_from_rais, industry_division, industry_section
from painel.functions.numbers import round_half_even
from painel.operators.aggregate import sex_breakdown, wage_gap
from painel.operators.join import join_dimension

BALANCE_KEYS = ["ano", "mes", "sigla_uf", "sexo", "faixa_etaria"]


def _filled(*cols: str) -> F.Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def _text_filled(col: str) -> F.Column:
    """Not null and not the empty text (an empty field reads back as missing)."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def employment_balance(silver_movements: DataFrame) -> DataFrame:
    """Monthly hires, separations, net jobs and mean hiring wage per profile.

    Rows lacking any key are left out; repeated rows each count; a late
    declaration counts in the month of its movement.
    """
    saldo = F.col("saldo_movimentacao")
    hire = saldo == 1
    return (
        silver_movements.where(_filled(*BALANCE_KEYS))
        .groupBy(*BALANCE_KEYS)
        .agg(
            F.count_if(hire).alias("admissoes"),
            F.count_if(saldo == -1).alias("desligamentos"),
            F.coalesce(F.sum(saldo), F.lit(0)).cast("bigint").alias("saldo"),
            F.avg(F.when(hire, F.col("salario_mensal"))).alias("salario_medio_admissao"),
        )
    )


def hiring_wage_gap(silver_movements: DataFrame) -> DataFrame:
    """Gender gap of the mean hiring wage by state, year and month.

    Hires (balance +1) with a wage, a state and a known sex; one aggregation,
    the flow-side counterpart of the gaps computed on the job stock.
    """
    hires = silver_movements.where(
        (F.col("saldo_movimentacao") == 1) & _filled("ano", "mes", "sigla_uf", "salario_mensal", "sexo")
    )
    return wage_gap(hires, ["ano", "mes", "sigla_uf"], "sexo", "salario_mensal").select(
        "ano", "mes", "sigla_uf", "salario_feminino", "salario_masculino", "gap_pct"
    )


def late_declaration_share(movements: DataFrame) -> DataFrame:
    """Share of job-flow rows declared after their movement month, by state and month.

    A row is late when its declaration month (``competencia_dec``, YYYYMM) is
    after its movement month; this sizes the revisions a monthly balance
    receives after the month closes.  Rows without a state are left out.
    """
    movement_month = F.col("ano") * 100 + F.col("mes")
    late = F.col("competencia_dec") > movement_month
    per_month = movements.where(F.col("sigla_uf").isNotNull()).groupBy("ano", "mes", "sigla_uf").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late")
    )
    return per_month.withColumn(
        "late_pct", round_half_even(F.col("n_late") / F.col("n_rows") * F.lit(100.0))
    )


def annual_balance(balance: DataFrame) -> DataFrame:
    """Yearly net balance per state and sex (year as text)."""
    return (
        balance.where(F.col("sexo").isin(MALE, FEMALE))
        .groupBy("ano", "sigla_uf", "sexo")
        .agg(F.sum("saldo").cast("bigint").alias("saldo"))
        .select(F.col("ano").cast("string").alias("ano"), "sigla_uf", "sexo", "saldo")
    )


def contracts_with_occupation(silver_jobs: DataFrame) -> DataFrame:
    """Contracts with a state, pay, a known sex and an occupation code."""
    return silver_jobs.where(_filled("sigla_uf", "valor_remuneracao_media", "sexo") & _text_filled("cbo_2002"))


def occupation_distribution(silver_jobs: DataFrame) -> DataFrame:
    """Per year, state, occupation and sex: contracts, mean pay and the sex's share."""
    rows = contracts_with_occupation(silver_jobs)
    out = sex_breakdown(rows, ["ano", "sigla_uf", "cbo_2002"], "sexo", "valor_remuneracao_media")
    return out.select(
        "ano", "sigla_uf", "cbo_2002", "sexo", "n_vinculos", "salario_medio", "total_vinculos", "share_pct"
    )


def contracts_by_sector(silver_jobs: DataFrame) -> DataFrame:
    """Contracts with a state, pay, a known sex and an industry code, and their sector (``setor``)."""
    return silver_jobs.where(
        _filled("sigla_uf", "valor_remuneracao_media", "sexo") & _text_filled("cnae_2_subclasse")
    ).withColumn("setor", industry_section("cnae_2_subclasse"))


def wage_gap_by_sector(silver_jobs: DataFrame) -> DataFrame:
    """Per state, year, sector and sex: contracts, mean pay, share and the sector's gap."""
    rows = contracts_by_sector(silver_jobs)
    out = sex_breakdown(rows, ["sigla_uf", "ano", "setor"], "sexo", "valor_remuneracao_media", with_gap=True)
    return out.select(
        "sigla_uf", "ano", "setor", "sexo", "n_vinculos", "salario_medio", "total_vinculos", "share_pct", "gap_pct"
    )


def wage_gap_by_education(silver_jobs: DataFrame, female_share: DataFrame) -> DataFrame:
    """Gender wage gap by state, year and schooling level, with the survey share.

    Codes outside the schooling table give a null level that forms its own
    group.  The survey share has at most one row per level, so it is
    broadcast.
    """
    rows = silver_jobs.where(
        _filled("grau_instrucao_apos_2005", "valor_remuneracao_media", "sexo", "sigla_uf")
    ).withColumn("escolaridade", education_from_rais("grau_instrucao_apos_2005"))
    gaps = wage_gap(rows, ["sigla_uf", "ano", "escolaridade"], "sexo", "valor_remuneracao_media")
    joined = join_dimension(gaps, female_share, "escolaridade", "left", row_bound=len(EDUCATION_ORDER))
    return joined.select(
        "sigla_uf", "ano", "escolaridade", "salario_feminino", "salario_masculino", "gap_pct",
        "participacao_feminina_pct",
    )


def wage_gap_by_age_band(silver_jobs: DataFrame) -> DataFrame:
    """Gender wage gap of active contracts by state, year and computed age band.

    Rows lacking the state, age band, pay or a known sex are left out; one
    aggregation over the Silver jobs table, like the schooling gap.
    """
    rows = silver_jobs.where(_filled("sigla_uf", "faixa_etaria_calculada", "valor_remuneracao_media", "sexo"))
    gaps = wage_gap(rows, ["sigla_uf", "ano", "faixa_etaria_calculada"], "sexo", "valor_remuneracao_media")
    return gaps.select(
        "sigla_uf", "ano", F.col("faixa_etaria_calculada").alias("faixa_etaria"),
        "salario_feminino", "salario_masculino", "gap_pct",
    )


def industry_sections(contracts: DataFrame) -> DataFrame:
    """Every distinct industry subclass code with its division and sector."""
    codes = contracts.select("cnae_2_subclasse").where(F.col("cnae_2_subclasse").isNotNull()).distinct()
    return codes.select(
        "cnae_2_subclasse",
        industry_division("cnae_2_subclasse").alias("division"),
        industry_section("cnae_2_subclasse").alias("setor"),
    )
