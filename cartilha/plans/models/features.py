"""Build the feature table, with one row per municipal school network and year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import (
    percent,
    round_half_up,
    weighted_mean,
    weighted_sum_of_squares,
)
from cartilha.functions.clock import previous_year_value
from cartilha.functions.networks import MUNICIPAL
from cartilha.functions.rates import is_valid_weighted_pupil
from cartilha.plans.silver.directory import (
    DIRECTORY,
    TERRITORY_COLUMNS,
    with_location_columns,
)
from cartilha.plans.silver.indicator import compute_municipal_indicator
from cartilha.plans.silver.pupils import PUPILS, filter_by_networks
from cartilha.plans.silver.targets import MUNICIPAL_TARGETS, get_network_targets
from cartilha.sources.lake import Lake, Table


def compute_score_statistics(pupils: DataFrame) -> DataFrame:
    """Compute municipal networks' indicator, participation, and weighted score mean and stddev."""
    municipal_pupils = filter_by_networks(pupils, [MUNICIPAL]).filter(
        "id_municipio IS NOT NULL"
    )
    score = F.col("proficiencia")
    weight = F.when(is_valid_weighted_pupil() & score.isNotNull(), F.col("peso_aluno"))
    return compute_municipal_indicator(
        municipal_pupils,
        percent(F.count_if("registro_valido"), F.count("*")).alias("participation"),
        round_half_up(weighted_mean(score, weight)).alias("mean_score"),
        round_half_up(
            F.sqrt(weighted_sum_of_squares(score, weight) / F.sum(weight))
        ).alias("score_spread"),
    )


def with_previous_indicator(df: DataFrame) -> DataFrame:
    """Add each municipality's indicator for the previous year."""
    previous = previous_year_value(
        "indicador_alfabetizacao", Window.partitionBy("id_municipio")
    )
    return df.withColumn("previous_indicator", previous)


def with_next_target(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each municipality's effective target for the following year."""
    next_targets = get_network_targets(targets).selectExpr(
        "ano_meta - 1 AS ano", "id_municipio", "meta_alfabetizacao AS next_target"
    )
    return df.join(next_targets, ["ano", "id_municipio"], "left")


def _build_features(lake: Lake) -> DataFrame:
    history = with_previous_indicator(compute_score_statistics(lake.get(PUPILS)))
    enriched_df = with_location_columns(
        history, lake.get(DIRECTORY), *TERRITORY_COLUMNS
    )
    return with_next_target(enriched_df, lake.get(MUNICIPAL_TARGETS))


FEATURES = Table(
    "gold",
    "atributos_municipio",
    """
    ano bigint, id_municipio string, qtd_alunos bigint, indicador_alfabetizacao double,
    participation double, mean_score double, score_spread double, previous_indicator double,
    next_target double, nome_regiao string, capital_uf int, amazonia_legal int
    """,
    _build_features,
)


def municipal_features(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write features per municipality and year. No feature uses pupil data from a later year."""
    return Lake(spark, raw_dir, lake_dir).rebuild(FEATURES)
