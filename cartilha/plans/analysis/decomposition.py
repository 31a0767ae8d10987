"""Decompose the national score variance and the change in the national literacy rate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import (
    percent,
    round_half_up,
    weighted_mean,
    weighted_sum_of_squares,
)
from cartilha.functions.networks import ATOMIC_NETWORKS, PUBLIC_NETWORKS
from cartilha.functions.rates import is_valid_weighted_pupil, rollup_sum_aggs
from cartilha.plans.gold.evolution import EARLIER, LATER
from cartilha.plans.silver.directory import DIRECTORY, with_location_columns
from cartilha.plans.silver.indicator import compute_municipal_indicator
from cartilha.plans.silver.pupils import PUPILS, filter_by_networks
from cartilha.sources.lake import Lake

# Ordered from coarsest to finest. A group's key is its own column plus all preceding columns.
HIERARCHY_COLUMNS = (
    "ano",
    "nome_regiao",
    "sigla_uf",
    "id_municipio",
    "rede",
    "id_escola",
)
HIERARCHY_LEVELS = ("region", "state", "municipality", "network", "school", "pupil")


def decompose_variance(pupils: DataFrame, directory: DataFrame) -> DataFrame:
    """Compute the weighted between-group score variance within parent groups, per year and level.

    Each step rolls one level up to its parent, so only the first step scans pupil rows.
    """
    scored_pupils = filter_by_networks(pupils, ATOMIC_NETWORKS).filter(
        is_valid_weighted_pupil() & F.isnotnull("proficiencia")
    )
    groups = scored_pupils.withColumns(
        dict.fromkeys(("mean", "lowest", "highest"), F.col("proficiencia"))
    ).withColumnRenamed("peso_aluno", "weight")
    for depth, level in reversed(list(enumerate(HIERARCHY_LEVELS, start=1))):
        if level == "municipality":
            groups = with_location_columns(groups, directory, "nome_regiao", "sigla_uf")
        groups = _roll_up_to_parent(
            groups,
            [key for key in HIERARCHY_COLUMNS[:depth] if key in groups.columns],
            level,
        )

    total_sum_of_squares = F.when(
        F.col("lowest") < F.col("highest"), F.expr(" + ".join(HIERARCHY_LEVELS))
    )
    components = groups.withColumn("total", total_sum_of_squares).unpivot(
        ["ano", "weight", "total"], list(HIERARCHY_LEVELS), "level_name", "squares"
    )
    return components.select(
        "ano",
        "level_name",
        round_half_up(F.col("squares") / F.col("weight")).alias("score_variance"),
        round_half_up(percent(F.col("squares"), F.col("total"))).alias("share"),
    )


def _roll_up_to_parent(
    groups: DataFrame, parent_keys: list[str], level: str
) -> DataFrame:
    """Aggregate by `parent_keys`, adding the between-group sum of squares as column `level`."""
    mean, weight = F.col("mean"), F.col("weight")
    return groups.groupBy(*parent_keys).agg(
        weighted_sum_of_squares(mean, weight).alias(level),
        *(
            F.sum(name).alias(name)
            for name in groups.columns
            if name in (*HIERARCHY_LEVELS, "weight")
        ),
        weighted_mean(mean, weight).alias("mean"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def decompose_rate_change(
    pupils: DataFrame, directory: DataFrame, earlier: int = EARLIER, later: int = LATER
) -> DataFrame:
    """Decompose the rate change into rate and mix effects per region and public network.

    Each effect is weighted by the mean of the two years, so the effects sum with no residual.
    A cell that is missing in one year falls back to the other year's rate.
    """
    valid_pupils = filter_by_networks(pupils, PUBLIC_NETWORKS).filter(
        is_valid_weighted_pupil() & F.col("ano").isin(earlier, later)
    )
    indicator_with_region = with_location_columns(
        compute_municipal_indicator(valid_pupils), directory, "nome_regiao"
    )
    weight = F.col("peso_total")
    cells = (
        indicator_with_region.groupBy("ano", "nome_regiao", "rede")
        .agg(*rollup_sum_aggs())
        .withColumn("share", weight / F.sum(weight).over(Window.partitionBy("ano")))
        .withColumn("rate", percent(F.col("peso_alfabetizados"), weight))
    )
    pivot_aggs = [
        F.max(F.when(F.col("ano") == year, F.col(metric))).alias(f"{metric}_{year}")
        for metric in ("share", "rate")
        for year in (earlier, later)
    ]
    share_columns = [f"share_{earlier}", f"share_{later}"]
    rate_columns = [f"rate_{earlier}", f"rate_{later}"]
    pivoted = (
        cells.groupBy("nome_regiao", "rede").agg(*pivot_aggs).fillna(0.0, share_columns)
    )
    old_share, new_share = map(F.col, share_columns)
    old_rate = F.coalesce(*rate_columns)
    new_rate = F.coalesce(*reversed(rate_columns))
    return pivoted.withColumns(
        {
            "rate_effect": (new_rate - old_rate) * (old_share + new_share) / 2,
            "mix_effect": (new_share - old_share) * (old_rate + new_rate) / 2,
        }
    )


def inequality_decomposition(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Decompose each year's score variance across six nested levels, from region to pupil."""
    lake = Lake(spark, raw_dir, lake_dir)
    return decompose_variance(lake.get(PUPILS), lake.get(DIRECTORY))


def change_decomposition(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    earlier: int = EARLIER,
    later: int = LATER,
) -> DataFrame:
    """Decompose the change in the national public-network rate into rate and pupil mix effects."""
    lake = Lake(spark, raw_dir, lake_dir)
    return decompose_rate_change(lake.get(PUPILS), lake.get(DIRECTORY), earlier, later)
