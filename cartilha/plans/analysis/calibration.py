"""Calibrate weights so that assessed pupils also represent those who missed the test."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions.networks import ATOMIC_NETWORKS
from cartilha.operators.raking import rake
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.plans.silver.pupils import filter_by_networks
from cartilha.sources.lake import Lake


def compute_calibration_factors(indicator: DataFrame, sweeps: int) -> DataFrame:
    """Compute the weight multiplier for valid pupils per year, municipality and atomic network."""
    cells = filter_by_networks(indicator, ATOMIC_NETWORKS).filter(
        "id_municipio IS NOT NULL AND peso_total > 0"
    )
    raked = rake(
        cells,
        period="ano",
        row="id_municipio",
        column="rede",
        categories=ATOMIC_NETWORKS,
        weight="peso_total",
        goal="qtd_alunos",
        sweeps=sweeps,
    )
    return raked.selectExpr(
        "* EXCEPT (factor)", "peso_total * factor AS calibrated_weight", "factor"
    )


def calibrate_weights(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None, *, sweeps: int = 20
) -> DataFrame:
    """Rake the weights to match the pupil counts of each municipality and network."""
    return compute_calibration_factors(
        Lake(spark, raw_dir, lake_dir).get(INDICATOR), sweeps
    )
