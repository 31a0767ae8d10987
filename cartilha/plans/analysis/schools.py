"""Compute the indicator per school and rank schools within their municipality and network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import rounded_difference, percent
from cartilha.functions.rates import rollup_sum_aggs, pupil_sum_aggs, rate
from cartilha.operators.joins import skew_join_dimension
from cartilha.plans.silver.indicator import INDICATOR_KEY
from cartilha.plans.silver.pupils import PUPILS
from cartilha.session import materialize
from cartilha.sources.lake import Lake


def rank_schools(pupils: DataFrame) -> DataFrame:
    """Return each school's rate and its rank within its year, municipality and network."""
    schools = materialize(
        pupils.dropna(subset=list(INDICATOR_KEY))
        .groupBy(*INDICATOR_KEY, "id_escola")
        .agg(*pupil_sum_aggs(), F.count_if("registro_valido").alias("valid_pupils"))
        .withColumn("rate", rate())
    )
    schools_with_id = schools.filter("id_escola IS NOT NULL")
    return skew_join_dimension(
        schools_with_id,
        _rank_rates(schools),
        [*INDICATOR_KEY, "rate"],
        match_nulls=True,
    ).select(
        *INDICATOR_KEY,
        "id_escola",
        F.col("qtd_alunos").alias("pupils"),
        percent(F.col("valid_pupils"), F.col("qtd_alunos")).alias("participation"),
        "rate",
        "municipal_rate",
        rounded_difference("rate", "municipal_rate").alias("gap"),
        "school_rank",
    )


def _rank_rates(schools: DataFrame) -> DataFrame:
    """Return the rank of each distinct rate within its network, and the overall network rate.

    A large city has many schools but few distinct two-decimal rates, so ranking rates keeps the
    sort small. Pupils without a school id contribute only to the network rate.
    """
    rates = schools.groupBy(*INDICATOR_KEY, "rate").agg(
        *rollup_sum_aggs(), F.count("id_escola").alias("schools")
    )
    rank_window = Window.partitionBy(*INDICATOR_KEY).orderBy(F.desc_nulls_last("rate"))
    network_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.sum("schools").over(rank_window) - F.col("schools") + 1
    network_rate = rate(
        F.sum("peso_alfabetizados").over(network_window),
        F.sum("peso_total").over(network_window),
    )
    return rates.select(
        *INDICATOR_KEY,
        "rate",
        network_rate.alias("municipal_rate"),
        F.when(F.isnotnull("rate"), rank).alias("school_rank"),
    )


def school_indicator(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each school's rate, participation and rank within its local network."""
    return rank_schools(Lake(spark, raw_dir, lake_dir).get(PUPILS))
