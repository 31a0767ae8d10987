"""Analyse each state's score distribution beyond the single cutoff used by the indicator."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import clamp
from cartilha.functions.networks import ATOMIC_NETWORKS, PUBLIC_NETWORKS
from cartilha.functions.rates import is_valid_weighted_pupil, rate
from cartilha.operators.quantiles import weighted_quantiles
from cartilha.plans.silver.directory import DIRECTORY, with_location_columns, with_state
from cartilha.plans.silver.pupils import PUPILS, filter_by_networks
from cartilha.sources.lake import Lake


def rates_by_cutoff(
    pupils: DataFrame, directory: DataFrame, lowest: int, highest: int
) -> DataFrame:
    """Return the pupil count and weighted rate at or above each integer cutoff, per year and state.

    Each pupil is binned once, at the highest cutoff reached, and a running sum covers the lower
    cutoffs, so the pupil-level work does not grow with the number of cutoffs. The directory is
    joined after aggregating by municipality to avoid skew from large municipalities.
    """
    if lowest > highest:
        raise ValueError("the lowest cut lies above the highest")
    underflow_bin = lowest - 1
    score_bin = F.floor(
        clamp(F.coalesce("proficiencia", F.lit(underflow_bin)), underflow_bin, highest)
    ).cast("int")
    municipal_bins = pupils.groupBy("ano", "id_municipio", score_bin.alias("cut")).agg(
        F.count("*").alias("pupils"), F.sum("peso_aluno").alias("weight")
    )
    histograms = (
        with_location_columns(municipal_bins, directory, "sigla_uf")
        .groupBy("ano", "sigla_uf", "cut")
        .agg(F.expr("struct(sum(pupils) AS pupils, sum(weight) AS weight) AS bin"))
        .groupBy("ano", "sigla_uf")
        .agg(F.expr("map_from_entries(collect_list(struct(cut, bin))) AS bins"))
    )
    cutoff_grid = histograms.withColumn(
        "cut", F.explode(F.sequence(F.lit(underflow_bin), F.lit(highest)))
    )
    bins = cutoff_grid.selectExpr(
        "* EXCEPT (bins)",
        "zeroifnull(bins[cut].pupils) AS pupils",
        "zeroifnull(bins[cut].weight) AS weight",
    )
    cumulative_window = Window.partitionBy("ano", "sigla_uf").orderBy(F.desc("cut"))
    state_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rates = bins.select(
        "ano",
        "sigla_uf",
        "cut",
        F.sum("pupils").over(cumulative_window).alias("pupils_at_or_above"),
        rate(
            F.sum("weight").over(cumulative_window), F.sum("weight").over(state_window)
        ).alias("rate"),
    )
    return rates.filter(F.col("cut") > underflow_bin)


def _load_weighted_pupils(lake: Lake, networks: Iterable[str]) -> DataFrame:
    valid_pupils = filter_by_networks(lake.get(PUPILS), networks).filter(
        is_valid_weighted_pupil()
    )
    return valid_pupils.select(
        "ano", "id_municipio", "rede", "proficiencia", "peso_aluno"
    )


def cut_sensitivity(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    lowest: int = 700,
    highest: int = 800,
) -> DataFrame:
    """Compute each state's public-network indicator at every integer cutoff in a range."""
    lake = Lake(spark, raw_dir, lake_dir)
    return rates_by_cutoff(
        _load_weighted_pupils(lake, PUBLIC_NETWORKS),
        lake.get(DIRECTORY),
        lowest,
        highest,
    )


def approx_score_quantiles(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate weighted score quantiles per year, state and network, within 0.5% rank error."""
    group_keys = ["ano", "sigla_uf", "rede"]
    lake = Lake(spark, raw_dir, lake_dir)
    scored_pupils = _load_weighted_pupils(lake, ATOMIC_NETWORKS).dropna(
        subset="proficiencia"
    )
    pupils = with_state(scored_pupils, lake.get(DIRECTORY), census=lake.raw("alunos"))
    quantiles = weighted_quantiles(
        pupils, group_keys, "proficiencia", "peso_aluno", percentiles
    )
    return quantiles.selectExpr(
        *group_keys, "percentile", "row_count AS pupils", "proficiencia AS score"
    )
