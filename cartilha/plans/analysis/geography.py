"""Aggregate the indicator above the municipality level, always pooling over pupils."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import rounded_difference, percent
from cartilha.functions.networks import ATOMIC_NETWORKS, PUBLIC_NETWORKS
from cartilha.functions.rates import SUM_COLUMNS, rollup_sum_aggs, pupil_sum_aggs, rate
from cartilha.plans.silver.directory import (
    DIRECTORY,
    TERRITORY_COLUMNS,
    with_location_columns,
)
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.plans.silver.pupils import PUPILS, filter_by_networks
from cartilha.sources.lake import Lake

AREA_KEY = ("ano", "geo_level", "area")


def explode_geo_levels(
    municipal_sums: DataFrame, directory: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Expand each yearly municipal row into country, region and state rows, keeping `columns`."""
    sums_with_location = with_location_columns(
        municipal_sums,
        directory,
        "string(NULL) AS country",
        "nome_regiao AS region",
        "sigla_uf AS state",
    )
    return sums_with_location.unpivot(
        ["ano", *columns], ["country", "region", "state"], "geo_level", "area"
    )


def rates_by_geography(pupils: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute weighted and unweighted public-network rates at country, region and state level."""
    by_municipality = filter_by_networks(pupils, PUBLIC_NETWORKS).groupBy(
        "ano", "id_municipio"
    )
    municipal_sums = by_municipality.agg(
        *pupil_sum_aggs(),
        F.expr("count_if(registro_valido) AS valid"),
        F.expr("count_if(registro_valido AND alfabetizado_calculado) AS literate"),
    )
    exploded = explode_geo_levels(
        municipal_sums, directory, [*SUM_COLUMNS, "valid", "literate"]
    )
    return exploded.groupBy(*AREA_KEY).agg(
        F.sum("qtd_alunos").alias("pupils"),
        F.sum("valid").alias("valid_pupils"),
        rate(F.sum("peso_alfabetizados"), F.sum("peso_total")).alias("rate"),
        percent(F.sum("literate"), F.sum("valid")).alias("unweighted_rate"),
    )


def rates_by_territory(indicator: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute each atomic network's rate per territorial dimension and category."""
    category_exprs = (f"string({name}) AS {name}" for name in TERRITORY_COLUMNS)
    category_sums = (
        with_location_columns(
            filter_by_networks(indicator, ATOMIC_NETWORKS), directory, *category_exprs
        )
        .unpivot(
            ["ano", "rede", *SUM_COLUMNS],
            list(TERRITORY_COLUMNS),
            "dimension",
            "category",
        )
        .groupBy("ano", "rede", "dimension", "category")
        .agg(*rollup_sum_aggs())
    )
    # Each pupil is in exactly one category per dimension, so categories sum to the national total.
    national_window = Window.partitionBy("ano", "rede", "dimension")
    national_rate = rate(
        F.sum("peso_alfabetizados").over(national_window),
        F.sum("peso_total").over(national_window),
    )
    rates = category_sums.withColumns(
        {"pupils": F.col("qtd_alunos"), "rate": rate(), "national_rate": national_rate}
    )
    return rates.withColumn("gap", rounded_difference("rate", "national_rate")).drop(
        *SUM_COLUMNS
    )


def indicator_by_geography(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the weighted and unweighted public-network indicator by country, region and state."""
    lake = Lake(spark, raw_dir, lake_dir)
    return rates_by_geography(lake.get(PUPILS), lake.get(DIRECTORY))


def inequality_by_territory(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each network's gap to its national rate by region, capital status and forest zone."""
    lake = Lake(spark, raw_dir, lake_dir)
    return rates_by_territory(lake.get(INDICATOR), lake.get(DIRECTORY))
