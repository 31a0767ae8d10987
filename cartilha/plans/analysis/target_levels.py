"""Compare results with the applicable state and national targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import rounded_difference
from cartilha.functions.networks import ATOMIC_NETWORKS, PUBLIC_CODE, PUBLIC_LABEL
from cartilha.functions.text import standard_code
from cartilha.operators.ranking import deduplicate_by_key
from cartilha.plans.silver.directory import DIRECTORY, with_location_columns
from cartilha.plans.silver.indicator import INDICATOR, INDICATOR_KEY
from cartilha.plans.silver.published import get_published_rates, clean_state_results
from cartilha.plans.silver.pupils import filter_by_networks
from cartilha.plans.silver.targets import (
    MUNICIPAL_TARGETS,
    NATIONAL_TARGETS,
    PRECEDENCE_COLUMNS,
    STATE_TARGETS,
    explode_targets_by_network,
)
from cartilha.sources.lake import Lake

TARGET_LEVELS = ("meta_municipio", "meta_uf", "meta_brasil")


def join_targets_by_level(
    indicator: DataFrame,
    directory: DataFrame,
    municipal_targets: DataFrame,
    state_targets: DataFrame,
    national_targets: DataFrame,
) -> DataFrame:
    """Join each atomic network's result to at most one target per level.

    A network-specific target takes precedence over the overall public-network target.
    """
    municipal_results = filter_by_networks(indicator, ATOMIC_NETWORKS).filter(
        "id_municipio IS NOT NULL"
    )
    df = with_location_columns(municipal_results, directory, "sigla_uf")
    df = _with_target(df, municipal_targets, "meta_municipio", ["id_municipio", "rede"])
    df = _with_target(
        df,
        explode_targets_by_network(state_targets),
        "meta_uf",
        ["sigla_uf", "rede"],
        "is_own",
    )
    df = _with_target(
        df,
        explode_targets_by_network(national_targets),
        "meta_brasil",
        ["rede"],
        "is_own",
    )
    result = F.col("indicador_alfabetizacao")
    met_count = sum(
        (result >= F.col(name)).eqNullSafe(True).cast("bigint")
        for name in TARGET_LEVELS
    )
    targets_met = F.when(result.isNotNull(), met_count).alias("targets_met")
    return df.select(*INDICATOR_KEY, "sigla_uf", result, *TARGET_LEVELS, targets_met)


def compare_states_to_targets(
    results: DataFrame, state_targets: DataFrame, national_targets: DataFrame
) -> DataFrame:
    """Compare each state's published public-network rate with that year's public targets."""
    is_public = F.col("rede") == PUBLIC_LABEL
    public_state_targets = state_targets.filter(is_public).withColumn(
        "sigla_uf", standard_code("sigla_uf")
    )
    df = get_published_rates(results, "sigla_uf", [PUBLIC_CODE])
    df = _with_target(df, public_state_targets, "meta_uf", ["sigla_uf"])
    df = _with_target(df, national_targets.filter(is_public), "meta_brasil", [])
    published_rate = F.col("published_rate")
    return df.select(
        "ano",
        "sigla_uf",
        published_rate,
        "meta_uf",
        "meta_brasil",
        rounded_difference(published_rate, "meta_uf").alias("state_gap"),
        rounded_difference(published_rate, "meta_brasil").alias("national_gap"),
        (published_rate >= F.col("meta_uf")).alias("met_state"),
        (published_rate >= F.col("meta_brasil")).alias("met_national"),
    )


def _with_target(
    df: DataFrame,
    targets: DataFrame,
    output_column: str,
    join_keys: list[str],
    *priority_columns: str,
) -> DataFrame:
    """Left join the single effective target for each row's keys and year as `output_column`."""
    deduplicated = deduplicate_by_key(
        targets, [*join_keys, "ano_meta"], [*priority_columns, *PRECEDENCE_COLUMNS]
    )
    yearly_targets = deduplicated.selectExpr(
        *join_keys, "ano_meta AS ano", f"meta_alfabetizacao AS {output_column}"
    )
    return df.join(yearly_targets, [*join_keys, "ano"], "left")


def targets_at_three_levels(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join each municipal result to its effective municipal, state and national target."""
    tables = (INDICATOR, DIRECTORY, MUNICIPAL_TARGETS, STATE_TARGETS, NATIONAL_TARGETS)
    return join_targets_by_level(*map(Lake(spark, raw_dir, lake_dir).get, tables))


def state_targets_vs_results(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare each state's published public-network rate with its state and national targets."""
    lake = Lake(spark, raw_dir, lake_dir)
    results = clean_state_results(lake.raw("uf"))
    return compare_states_to_targets(
        results, lake.get(STATE_TARGETS), lake.get(NATIONAL_TARGETS)
    )
