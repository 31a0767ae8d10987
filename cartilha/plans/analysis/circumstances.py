"""Analyse results by socioeconomic context: municipal income, adult literacy and urban share."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import percent, round_half_up
from cartilha.functions.networks import MUNICIPAL, PUBLIC_NETWORKS
from cartilha.functions.rates import (
    SUM_COLUMNS,
    is_valid_weighted_pupil,
    rollup_sum_aggs,
    pupil_sum_aggs,
    rate,
)
from cartilha.operators.neighbours import find_nearest_neighbours
from cartilha.operators.ordering import with_midranks
from cartilha.plans.analysis.geography import AREA_KEY, explode_geo_levels
from cartilha.plans.gold.evolution import LATER
from cartilha.plans.silver.census import CENSUS
from cartilha.plans.silver.directory import DIRECTORY
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.plans.silver.pupils import PUPILS, filter_by_networks
from cartilha.session import materialize
from cartilha.sources.lake import Lake
from cartilha.sources.schemas import CENSUS_METRICS

INCOME_COLUMN = "renda_per_capita"


def compute_slope_indices(
    pupils: DataFrame, directory: DataFrame, census: DataFrame
) -> DataFrame:
    """Compute the slope index of inequality by municipal income for each year and area.

    Pupils are ranked by their municipality's income on a weighted scale from 0 to 1. The index is
    the weighted regression slope of outcome on rank: the fitted gap in points from rank 0 to 1.
    """
    municipal_sums = pupils.groupBy("ano", "id_municipio").agg(*pupil_sum_aggs())
    sums_with_income = municipal_sums.join(
        census.select("id_municipio", INCOME_COLUMN).dropna(), "id_municipio"
    )
    income_groups = (
        explode_geo_levels(sums_with_income, directory, [INCOME_COLUMN, *SUM_COLUMNS])
        .groupBy(*AREA_KEY, INCOME_COLUMN)
        .agg(*rollup_sum_aggs(), F.count("*").alias("municipalities"))
    )
    # Midranks have a weighted mean of 0.5, so subtracting it centres them.
    centred_rank, weight, literate_weight = F.col("position") - 0.5, *map(
        F.col, SUM_COLUMNS[1:]
    )
    slope = percent(
        F.sum(literate_weight * centred_rank),
        F.sum(weight * centred_rank * centred_rank),
    )
    return (
        with_midranks(income_groups, AREA_KEY, INCOME_COLUMN, "peso_total", "position")
        .groupBy(*AREA_KEY)
        .agg(
            F.sum("qtd_alunos").alias("pupils"),
            F.sum("municipalities").alias("municipalities"),
            rate(F.sum(literate_weight), F.sum(weight)).alias("rate"),
            F.when(F.count("*") > 1, round_half_up(slope)).alias("slope_index"),
        )
    )


def compare_with_peers(results: DataFrame, census: DataFrame, peers: int) -> DataFrame:
    """Compare each municipality's `result` with those of its nearest neighbours.

    Distance is measured over standardised census metrics, with income on a log scale.
    Municipalities with a missing value or non-positive income are excluded.
    """
    features = census.withColumn(INCOME_COLUMN, F.log(INCOME_COLUMN))
    complete_cases = materialize(results.join(features, "id_municipio").dropna())
    feature_stats = complete_cases.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in CENSUS_METRICS)
    )
    standardised = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(
            CENSUS_METRICS, feature_stats.first(), strict=True
        )
    }
    # Pack the result into the key struct to avoid a later join. The struct still sorts by id.
    points = complete_cases.withColumns(
        standardised | {"own": F.struct("id_municipio", "result")}
    )
    return find_nearest_neighbours(points, "own", CENSUS_METRICS, peers).select(
        "own.id_municipio",
        F.col("neighbour.id_municipio").alias("peer_id"),
        F.col("rank").alias("peer_rank"),
        "distance",
        "own.result",
        F.col("neighbour.result").alias("peer_indicator"),
        F.avg("neighbour.result").over(Window.partitionBy("own")).alias("peer_mean"),
    )


def income_gradient(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Measure the public-network literacy gradient from the poorest to richest municipalities."""
    lake = Lake(spark, raw_dir, lake_dir)
    pupils = filter_by_networks(lake.get(PUPILS), PUBLIC_NETWORKS).filter(
        is_valid_weighted_pupil()
    )
    return compute_slope_indices(pupils, lake.get(DIRECTORY), lake.get(CENSUS))


def peer_benchmark(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    year: int = LATER,
    peers: int = 10,
) -> DataFrame:
    """Benchmark each municipal network against its closest socioeconomic peers."""
    lake = Lake(spark, raw_dir, lake_dir)
    indicator = filter_by_networks(lake.get(INDICATOR), [MUNICIPAL]).filter(
        F.col("ano") == year
    )
    results = indicator.selectExpr("id_municipio", "indicador_alfabetizacao AS result")
    comparison = compare_with_peers(results, lake.get(CENSUS), peers)
    return comparison.withColumnRenamed("result", f"indicador_{year:d}")
