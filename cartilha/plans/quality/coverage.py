"""Assessment coverage of the municipality directory. It is not a census, so gaps are expected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import percent
from cartilha.operators.reshape import union_by_name
from cartilha.plans.silver.directory import DIRECTORY
from cartilha.session import materialize
from cartilha.sources.lake import Lake


def compute_coverage(
    pupils: DataFrame, results: DataFrame, directory: DataFrame
) -> DataFrame:
    """Count directory municipalities with pupils, results or neither, per year and state."""
    occurrences = union_by_name(
        [
            pupils.selectExpr("ano", "id_municipio", "true AS has_pupils"),
            results.selectExpr("ano", "id_municipio", "true AS has_results"),
        ]
    ).filter("ano IS NOT NULL")
    flag_aggs = (F.bool_or(flag).alias(flag) for flag in ("has_pupils", "has_results"))
    observed = materialize(occurrences.groupBy("ano", "id_municipio").agg(*flag_aggs))
    covered = observed.join(
        directory.select("id_municipio", "sigla_uf"), "id_municipio"
    )
    # Report every state for every year, even if the state has no data for that year.
    years = observed.select("ano").distinct().agg(F.collect_list("ano")).scalar()
    state_totals = directory.groupBy("sigla_uf").agg(F.count("*").alias("listed"))
    expected = state_totals.withColumn("ano", years).withColumn("ano", F.explode("ano"))
    grouped = union_by_name([expected, covered]).groupBy("ano", "sigla_uf")
    return grouped.agg(
        F.sum("listed").alias("listed"),
        F.count_if("has_pupils").alias("with_pupils"),
        F.count_if("has_results").alias("with_results"),
        (F.sum("listed") - F.count("id_municipio")).alias("with_neither"),
        percent(F.count_if("has_pupils"), F.sum("listed")).alias("pupil_coverage"),
    )


def check_coverage(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the municipalities with pupils and published results, per year and state."""
    lake = Lake(spark, raw_dir, lake_dir)
    return compute_coverage(
        lake.raw("alunos"), lake.raw("municipio"), lake.get(DIRECTORY)
    )
