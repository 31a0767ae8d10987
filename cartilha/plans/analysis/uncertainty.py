"""Estimate confidence intervals for each state's indicator.

Pupil outcomes are correlated within a school, so a cluster bootstrap resamples whole schools.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import percent, round_half_up
from cartilha.functions.networks import PUBLIC_NETWORKS
from cartilha.functions.rates import (
    is_valid_weighted_pupil,
    rollup_sum_aggs,
    pupil_sum_aggs,
    rate,
)
from cartilha.operators.joins import skew_join_dimension, null_safe_join
from cartilha.operators.resampling import bootstrap_sums
from cartilha.plans.silver.directory import DIRECTORY, with_state
from cartilha.plans.silver.pupils import PUPILS, filter_by_networks
from cartilha.session import materialize
from cartilha.sources.lake import Lake

STATE_YEAR_KEY = ("ano", "sigla_uf")
WEIGHT_COLUMNS = ("peso_alfabetizados", "peso_total")
INTERVAL_QUANTILES = {"lower_limit": 0.025, "upper_limit": 0.975}


def bootstrap_state_intervals(
    pupils: DataFrame, directory: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Compute the rate and its 95% confidence interval per year and `sigla_uf`.

    The interval is null for states with only one school.
    """
    school_sums = materialize(
        pupils.groupBy("ano", "id_municipio", "id_escola").agg(*pupil_sum_aggs())
    )
    sums_with_state = with_state(school_sums, directory)
    schools = materialize(
        sums_with_state.groupBy(*STATE_YEAR_KEY, "id_escola").agg(*rollup_sum_aggs())
    )
    state_rates = schools.groupBy(*STATE_YEAR_KEY).agg(
        F.count("*").alias("schools"), rate(*map(F.sum, WEIGHT_COLUMNS)).alias("rate")
    )
    school_counts = state_rates.filter("schools > 1").drop("rate")
    schools_with_counts = skew_join_dimension(
        schools, school_counts, STATE_YEAR_KEY, "inner", match_nulls=True
    )
    replicate_sums = bootstrap_sums(
        schools_with_counts,
        STATE_YEAR_KEY,
        "id_escola",
        "schools",
        WEIGHT_COLUMNS,
        replicates,
        seed,
    )
    replicate_rate = percent(*map(F.col, WEIGHT_COLUMNS))
    intervals = replicate_sums.groupBy(*STATE_YEAR_KEY).agg(
        *(
            round_half_up(F.percentile(replicate_rate, quantile)).alias(name)
            for name, quantile in INTERVAL_QUANTILES.items()
        )
    )
    return null_safe_join(state_rates, intervals, STATE_YEAR_KEY, "left")


def bootstrap_indicator_interval(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each state's public-network indicator.

    The interval helps distinguish real change from sampling noise.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    public_pupils = filter_by_networks(lake.get(PUPILS), PUBLIC_NETWORKS)
    valid_pupils = public_pupils.filter(
        is_valid_weighted_pupil() & F.isnotnull("id_escola")
    )
    return bootstrap_state_intervals(
        valid_pupils, lake.get(DIRECTORY), replicates, seed
    )
