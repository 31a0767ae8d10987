"""Build target attainment tables for municipal networks, by municipality and by state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import rounded_difference, percent, round_half_up
from cartilha.functions.networks import MUNICIPAL
from cartilha.plans.silver.directory import (
    DIRECTORY,
    LOCATION_COLUMNS,
    with_location_columns,
)
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.plans.silver.targets import MUNICIPAL_TARGETS, get_network_targets
from cartilha.sources.lake import Lake, Table
from cartilha.sources.schemas import TARGET_COLUMN_YEARS


def compare_to_targets(
    indicator: DataFrame, targets: DataFrame, network: str = MUNICIPAL
) -> DataFrame:
    """Compare one network's results with the effective target for the same year.

    Results without a target are dropped. Results with a null rate are kept and marked as not met.
    """
    yearly_targets = get_network_targets(targets, network).withColumnRenamed(
        "ano_meta", "ano"
    )
    # Filter early: the join alone would drop other years only after reading and ranking pupils.
    is_in_scope = (F.col("rede") == network) & F.col("ano").isin(
        *TARGET_COLUMN_YEARS.values()
    )
    results = indicator.filter(is_in_scope).join(
        yearly_targets, ["ano", "id_municipio"]
    )
    result = F.col("indicador_alfabetizacao")
    target = F.col("meta_alfabetizacao")
    return results.withColumns(
        {
            "diferenca_meta": rounded_difference(result, target),
            "atingiu_meta": (result >= target).eqNullSafe(True),
        }
    )


def summarise_states(attainment: DataFrame) -> DataFrame:
    """Aggregate target attainment per year and state, weighting all municipalities equally."""
    municipality_count = F.count("*")
    met_count = F.count_if("atingiu_meta")
    return attainment.groupBy("ano", "sigla_uf").agg(
        municipality_count.alias("total_municipios"),
        round_half_up(F.avg("indicador_alfabetizacao")).alias("media_indicador"),
        round_half_up(F.avg("meta_alfabetizacao")).alias("media_meta"),
        met_count.alias("municipios_atingiram_meta"),
        round_half_up(percent(met_count, municipality_count)).alias(
            "percentual_atingiram_meta"
        ),
    )


def _build_attainment(lake: Lake) -> DataFrame:
    results = compare_to_targets(lake.get(INDICATOR), lake.get(MUNICIPAL_TARGETS))
    return with_location_columns(results, lake.get(DIRECTORY), *LOCATION_COLUMNS)


ATTAINMENT = Table(
    "gold",
    "metas_resultados_municipio",
    """
    ano bigint, id_municipio string, nome_municipio string, sigla_uf string, nome_uf string,
    nome_regiao string, indicador_alfabetizacao double, meta_alfabetizacao double,
    diferenca_meta double, atingiu_meta boolean
    """,
    _build_attainment,
)

STATE_SUMMARY = Table(
    "gold",
    "resumo_uf",
    """
    ano bigint, sigla_uf string, total_municipios bigint, media_indicador double,
    media_meta double, municipios_atingiram_meta bigint, percentual_atingiram_meta double
    """,
    lambda lake: summarise_states(lake.ensure(ATTAINMENT)),
)


def gold_targets_vs_results(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the table comparing each municipal network's indicator with that year's target."""
    return Lake(spark, raw_dir, lake_dir).rebuild(ATTAINMENT)


def gold_state_summary(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the yearly state summary: mean indicator and count of municipalities on target."""
    return Lake(spark, raw_dir, lake_dir).rebuild(STATE_SUMMARY)
