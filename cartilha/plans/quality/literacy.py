"""Validation of derived literacy against the source flag and the officially announced rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import rounded_difference
from cartilha.functions.networks import PUBLIC_NETWORKS
from cartilha.functions.rates import rollup_sum_aggs, rate
from cartilha.operators.reshape import create_literal_df, union_by_name
from cartilha.plans.silver.directory import DIRECTORY, with_location_columns
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.plans.silver.pupils import PUPILS, filter_by_networks
from cartilha.sources.lake import Lake

# The officially announced national rates of the public networks, given to one decimal.
ANNOUNCED_RATES = {2023: 56.0, 2024: 59.2}


def compare_announced_rates(
    indicator: DataFrame, announced: Mapping[int, float], tolerance: float
) -> DataFrame:
    """Compare aggregated and announced public rates for each year present on either side."""
    expected = create_literal_df(
        indicator.sparkSession, announced.items(), "ano bigint, rate double"
    )
    yearly_totals = (
        union_by_name([filter_by_networks(indicator, PUBLIC_NETWORKS), expected])
        .groupBy("ano")
        .agg(*rollup_sum_aggs(), F.max("rate").alias("expected_rate"))
    )
    comparison = yearly_totals.select(
        "ano",
        F.zeroifnull("qtd_alunos").alias("pupils"),
        rate().alias("rate"),
        "expected_rate",
        rounded_difference(rate(), "expected_rate").alias("difference"),
    )
    within_tolerance = (F.abs("difference") <= tolerance).eqNullSafe(True)
    return comparison.withColumn(
        "passed", F.when(F.col("expected_rate").isNotNull(), within_tolerance)
    )


def summarize_cutoff_divergence(pupils: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the pupil count and score range per year, state and pair of literacy flags."""
    flag_columns = ["alfabetizado_original", "alfabetizado_calculado"]
    per_municipality = pupils.groupBy("ano", "id_municipio", *flag_columns).agg(
        F.count("*").alias("pupils"),
        F.min("proficiencia").alias("lowest_score"),
        F.max("proficiencia").alias("highest_score"),
    )
    per_state = with_location_columns(per_municipality, directory, "sigla_uf").groupBy(
        "ano", "sigla_uf", *flag_columns
    )
    return per_state.agg(
        F.sum("pupils").alias("pupils"),
        F.min("lowest_score").alias("lowest_score"),
        F.max("highest_score").alias("highest_score"),
        F.expr("(alfabetizado_original != alfabetizado_calculado) IS TRUE AS diverges"),
    )


def check_official_indicator(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    announced: Mapping[int, float] = ANNOUNCED_RATES,
    tolerance: float = 0.05,
) -> DataFrame:
    """Recompute each year's national public indicator and test it against the announced one."""
    return compare_announced_rates(
        Lake(spark, raw_dir, lake_dir).get(INDICATOR), announced, tolerance
    )


def check_cut_divergence(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate the source and derived literacy flags to show the source's score cutoff."""
    lake = Lake(spark, raw_dir, lake_dir)
    return summarize_cutoff_divergence(lake.get(PUPILS), lake.get(DIRECTORY))
