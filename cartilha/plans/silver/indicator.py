"""The municipal indicator and yearly quality tables, both aggregated from the cleaned pupils."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import percent, round_half_up
from cartilha.functions.rates import pupil_sum_aggs, rate
from cartilha.plans.silver.pupils import PUPILS
from cartilha.sources.lake import Lake, Table

INDICATOR_KEY = ("ano", "id_municipio", "rede")


def compute_municipal_indicator(pupils: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the weighted literacy rate and `extra_aggs` per year, municipality and network."""
    totals = pupils.groupBy(*INDICATOR_KEY).agg(*pupil_sum_aggs(), *extra_aggs)
    return totals.withColumn("indicador_alfabetizacao", rate())


def compute_yearly_quality(pupils: DataFrame) -> DataFrame:
    """Count valid and invalid pupils, literacy flag mismatches and municipalities per year."""
    counts = pupils.groupBy("ano").agg(
        F.count("*").alias("total_alunos"),
        F.count_if("registro_valido").alias("alunos_validos"),
        F.expr("count_if(alfabetizado_original != alfabetizado_calculado)").alias(
            "divergencias"
        ),
        F.count_distinct("id_municipio").alias("municipios"),
    )
    total = F.col("total_alunos")
    valid = F.col("alunos_validos")
    return counts.withColumns(
        {
            "alunos_invalidos": total - valid,
            "pct_validos": round_half_up(percent(valid, total)),
        }
    )


INDICATOR = Table(
    "silver",
    "indicador_municipio",
    """
    ano bigint, id_municipio string, rede string, qtd_alunos bigint, peso_total double,
    peso_alfabetizados double, indicador_alfabetizacao double
    """,
    lambda lake: compute_municipal_indicator(lake.get(PUPILS)),
)

YEARLY_QUALITY = Table(
    "silver",
    "controle_qualidade_ano",
    """
    ano bigint, total_alunos bigint, alunos_validos bigint, alunos_invalidos bigint,
    pct_validos double, divergencias bigint, municipios bigint
    """,
    lambda lake: compute_yearly_quality(lake.get(PUPILS)),
)


def silver_indicator(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the weighted literacy rate per year, municipality and network."""
    return Lake(spark, raw_dir, lake_dir).rebuild(INDICATOR)


def silver_quality_by_year(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write yearly counts of valid pupils, literacy flag mismatches and municipalities."""
    return Lake(spark, raw_dir, lake_dir).rebuild(YEARLY_QUALITY)
