"""How men and women are spread over occupations, and how pay gaps within occupations change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from painel.codes import FEMALE, MALE
from painel.operators.aggregate import wage_gap
from painel.plans.labour.gold import contracts_with_occupation


def occupation_gap_trend(silver_jobs: DataFrame) -> DataFrame:
    """Gender pay gap of each occupation in its first and last year, with the change between them.

    Only years in which both sexes have pay count.  ``variacao_anual`` is the
    slope of a least-squares line through the gaps of all those years, in
    percentage points a year; with a single year there is none.
    """
    gaps = wage_gap(contracts_with_occupation(silver_jobs), ["cbo_2002", "ano"], "sexo", "valor_remuneracao_media")
    return (
        gaps.where("gap_pct is not null")
        .groupBy("cbo_2002")
        .agg(
            F.count("*").alias("n_anos"),
            F.min("ano").alias("ano_inicial"),
            F.max("ano").alias("ano_final"),
            F.min_by("gap_pct", "ano").alias("gap_inicial"),
            F.max_by("gap_pct", "ano").alias("gap_final"),
            F.when(F.count("*") > 1, F.regr_slope("gap_pct", "ano")).alias("variacao_anual"),
        )
        .select(
            "cbo_2002", "n_anos", "ano_inicial", "ano_final", "gap_inicial", "gap_final",
            (F.col("gap_final") - F.col("gap_inicial")).alias("variacao"), "variacao_anual",
        )
    )


def occupation_segregation(silver_jobs: DataFrame) -> DataFrame:
    """How far men and women work in different occupations, and what that adds to the pay gap, by state and year.

    ``dissimilaridade`` is the percentage of either sex that would have to
    change occupation for both to be spread alike.  ``diferenca``, men's mean
    pay less women's, is the sum of ``parte_salario`` (other pay in the same
    occupation, weighted by where women work) and ``parte_ocupacao`` (other
    occupations, at men's pay; at women's where no man works).  All four are
    null where a sex is absent.
    """
    men, women = F.col("sexo") == MALE, F.col("sexo") == FEMALE
    pay = F.col("valor_remuneracao_media")
    occupations = contracts_with_occupation(silver_jobs).groupBy("sigla_uf", "ano", "cbo_2002").agg(
        F.count_if(men).alias("men"), F.count_if(women).alias("women"),
        F.avg(F.when(men, pay)).alias("men_pay"), F.avg(F.when(women, pay)).alias("women_pay"),
    )
    # A state and year has at most one row for each code of the occupation list.
    group = Window.partitionBy("sigla_uf", "ano")
    shares = occupations.select(
        "*", F.sum("men").over(group).alias("n_masculino"), F.sum("women").over(group).alias("n_feminino")
    )
    share_of_men = F.try_divide("men", "n_masculino")
    share_of_women = F.try_divide("women", "n_feminino")
    level = F.coalesce("men_pay", "women_pay")
    same_occupation = share_of_women * (level - F.coalesce("women_pay", level))
    other_occupation = (share_of_men - share_of_women) * level
    return (
        shares.groupBy("sigla_uf", "ano", "n_masculino", "n_feminino")
        .agg(
            F.count("*").alias("n_ocupacoes"),
            (F.sum(F.abs(share_of_men - share_of_women)) * 50).alias("dissimilaridade"),
            F.when(F.col("n_masculino") > 0, F.sum(same_occupation)).alias("parte_salario"),
            F.sum(other_occupation).alias("parte_ocupacao"),
        )
        .select(
            "sigla_uf", "ano", "n_masculino", "n_feminino", "n_ocupacoes", "dissimilaridade",
            (F.col("parte_salario") + F.col("parte_ocupacao")).alias("diferenca"), "parte_salario", "parte_ocupacao",
        )
    )
