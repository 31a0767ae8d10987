"""Estimate assessment coverage as distinct counts of pupils, schools and municipalities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.reshape import union_by_name
from cartilha.plans.silver.directory import DIRECTORY, with_state
from cartilha.sources.lake import Lake

DISTINCT_COUNT_COLUMNS = {
    "pupils": "id_aluno",
    "schools": "id_escola",
    "municipalities": "id_municipio",
}

# HyperLogLog (HLL) sketches with 2^14 registers have a standard error of 0.8%.
HLL_PRECISION = 14


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct counts per year and `sigla_uf`, per year and overall.

    HLL sketches are built once per state and year, then merged for the coarser scopes.
    This counts each value once per scope without rescanning the input.
    """
    # Hash the ids first because HLL sketches ignore empty strings.
    sketch_aggs = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
        ).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    state_sketches = df.groupBy("ano", "sigla_uf").agg(
        F.count("*").alias("row_count"), *sketch_aggs
    )
    scope = (
        F.when(F.grouping("ano") == 1, "all")
        .when(F.grouping("sigla_uf") == 1, "year")
        .otherwise("state_year")
    )
    estimates = state_sketches.rollup("ano", "sigla_uf").agg(
        scope.alias("scope"),
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in DISTINCT_COUNT_COLUMNS
        ),
    )
    return estimates.selectExpr("scope", "* EXCEPT (scope)")


def approx_distinct_counts(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate distinct pupils, schools and municipalities across batch and streaming data."""
    lake = Lake(spark, raw_dir, lake_dir)
    all_pupils = union_by_name(map(lake.raw, ("alunos", "alunos_streaming")))
    pupils_with_year = all_pupils.filter("ano IS NOT NULL").select(
        "ano", *DISTINCT_COUNT_COLUMNS.values()
    )
    return estimate_distinct_counts(with_state(pupils_with_year, lake.get(DIRECTORY)))
