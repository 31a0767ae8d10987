"""Track municipal target revisions, project progress and rank municipalities by shortfall."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import (
    clamp,
    rounded_difference,
    percent,
    round_half_up,
)
from cartilha.operators.joins import null_safe_join
from cartilha.operators.ranking import top_n_per_key
from cartilha.plans.gold.attainment import compare_to_targets
from cartilha.plans.gold.evolution import LATER, compare_years
from cartilha.plans.silver.directory import DIRECTORY, with_location_columns
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.plans.silver.targets import MUNICIPAL_TARGETS, get_network_targets
from cartilha.session import materialize
from cartilha.sources.lake import Lake


def find_target_revisions(targets: DataFrame) -> DataFrame:
    """Return the targets that changed since the previous report that included them."""
    target_keys = ["id_municipio", "rede", "ano_meta"]
    reported_targets = (
        targets.dropna(subset=[*target_keys, "ano_referencia"])
        .groupBy(*target_keys, "ano_referencia")
        .agg(F.max("meta_alfabetizacao").alias("new_target"))
    )
    history_window = Window.partitionBy(*target_keys).orderBy("ano_referencia")
    targets_with_previous = reported_targets.select(
        *target_keys,
        "ano_referencia",
        F.lag("ano_referencia").over(history_window).alias("previous_reference"),
        F.lag("new_target").over(history_window).alias("previous_target"),
        "new_target",
    )
    revisions = targets_with_previous.filter("new_target != previous_target")
    return revisions.withColumn(
        "target_change", rounded_difference("new_target", "previous_target")
    )


def project_trajectories(
    indicator: DataFrame, targets: DataFrame, year: int = LATER
) -> DataFrame:
    """Compute the required annual gain and a linear projection for each target after `year`.

    The projection extrapolates the latest year-over-year change.
    """
    future_targets = get_network_targets(targets).filter(F.col("ano_meta") > year)
    df = compare_years(indicator, year - 1, year).join(future_targets, "id_municipio")
    latest_rate = F.col(f"indicador_{year}")
    target = F.col("meta_alfabetizacao")
    years_left = F.col("ano_meta") - year
    projected_rate = round_half_up(
        clamp(latest_rate + years_left * F.col("variacao_pontos"), 0.0, 100.0)
    )
    return df.select(
        "id_municipio",
        "ano_meta",
        latest_rate,
        "variacao_pontos",
        target,
        ((target - latest_rate) / years_left).alias("required_gain"),
        projected_rate.alias("projected"),
        (projected_rate >= target).alias("on_track"),
    )


def rank_priority_municipalities(
    indicator: DataFrame, targets: DataFrame, directory: DataFrame, top: int
) -> DataFrame:
    """Return the `top` municipalities per year and state by weighted literate pupil shortfall."""
    group_keys = ["ano", "sigla_uf"]
    shortfall = F.expr("meta_alfabetizacao / 100 * peso_total - peso_alfabetizados")
    below_target = (
        compare_to_targets(indicator, targets)
        .withColumn("shortfall", round_half_up(shortfall))
        .filter("indicador_alfabetizacao < meta_alfabetizacao AND shortfall > 0")
        .select(
            "ano",
            "id_municipio",
            "indicador_alfabetizacao",
            "meta_alfabetizacao",
            "shortfall",
        )
    )
    enriched = materialize(
        with_location_columns(
            below_target, directory, "sigla_uf", "nome AS nome_municipio"
        )
    )
    top_municipalities = top_n_per_key(
        enriched, group_keys, top, "priority", ["shortfall"], ["id_municipio"]
    )
    state_totals = enriched.groupBy(*group_keys).agg(
        F.sum("shortfall").alias("state_shortfall")
    )
    return null_safe_join(top_municipalities, state_totals, group_keys, "inner").select(
        *group_keys,
        F.col("priority").cast("bigint"),
        "id_municipio",
        "nome_municipio",
        "indicador_alfabetizacao",
        "meta_alfabetizacao",
        "shortfall",
        percent(F.col("shortfall"), F.col("state_shortfall")).alias("state_share"),
    )


def target_revisions(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List the municipal targets revised by a later report, with their old and new values."""
    return find_target_revisions(Lake(spark, raw_dir, lake_dir).get(MUNICIPAL_TARGETS))


def target_trajectory(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None, *, year: int = LATER
) -> DataFrame:
    """Compare each municipality's annual gain in `year` with the gain its later targets require."""
    lake = Lake(spark, raw_dir, lake_dir)
    return project_trajectories(lake.get(INDICATOR), lake.get(MUNICIPAL_TARGETS), year)


def priority_municipalities(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None, *, top: int = 10
) -> DataFrame:
    """Rank municipalities per state and year by their target shortfall, measured in pupils."""
    lake = Lake(spark, raw_dir, lake_dir)
    return rank_priority_municipalities(
        lake.get(INDICATOR), lake.get(MUNICIPAL_TARGETS), lake.get(DIRECTORY), top
    )
