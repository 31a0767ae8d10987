"""Reconciliation of published rates with rates computed from pupil records.

If a key was published more than once, its highest parseable rate is used.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import rounded_difference
from cartilha.functions.networks import (
    ATOMIC_NETWORKS,
    NETWORKS_BY_CODE,
    PUBLIC_NETWORKS,
    PUBLIC_CODE,
    covering_codes,
)
from cartilha.functions.rates import rollup_sum_aggs, rate
from cartilha.plans.silver.directory import DIRECTORY, with_location_columns
from cartilha.plans.silver.indicator import INDICATOR, INDICATOR_KEY
from cartilha.plans.silver.published import (
    MUNICIPAL_RESULTS,
    get_published_rates,
    clean_state_results,
)
from cartilha.plans.silver.pupils import filter_by_networks
from cartilha.sources.lake import Lake


def compare_municipal_rates(indicator: DataFrame, results: DataFrame) -> DataFrame:
    """Full outer join computed and published rates on year, municipality and atomic network."""
    computed = (
        filter_by_networks(indicator, ATOMIC_NETWORKS)
        .filter("id_municipio IS NOT NULL")
        .selectExpr(
            *INDICATOR_KEY, "qtd_alunos", "indicador_alfabetizacao AS computed_rate"
        )
    )
    published = get_published_rates(results, "id_municipio", ATOMIC_NETWORKS)
    found_in = (
        F.when(F.col("published_rows").isNull(), "computed")
        .when(F.col("qtd_alunos").isNull(), "published")
        .otherwise("both")
    )
    return computed.join(published, list(INDICATOR_KEY), "full").select(
        *INDICATOR_KEY,
        "computed_rate",
        "published_rate",
        F.zeroifnull("published_rows").alias("published_rows"),
        rounded_difference("computed_rate", "published_rate").alias("difference"),
        found_in.alias("found_in"),
    )


def compare_public_aggregate(indicator: DataFrame, results: DataFrame) -> DataFrame:
    """Compare each published public rate with the pooled rate of state and municipal networks."""
    join_keys = ["ano", "id_municipio"]
    published = get_published_rates(results, "id_municipio", [PUBLIC_CODE])
    public_indicator = filter_by_networks(indicator, PUBLIC_NETWORKS)
    pooled = public_indicator.groupBy(*join_keys).agg(
        *rollup_sum_aggs(), F.count("*").alias("networks")
    )
    non_null_rates = published.filter("published_rate IS NOT NULL")
    return _join_published_and_pooled(
        non_null_rates, pooled, join_keys, "rebuilt_rate", counts=["networks"]
    )


def compare_state_rates(
    indicator: DataFrame, results: DataFrame, directory: DataFrame
) -> DataFrame:
    """Compare each published state rate with the pooled rate of the networks its code covers."""
    join_keys = ["ano", "sigla_uf", "rede"]
    enriched = with_location_columns(
        filter_by_networks(indicator, ATOMIC_NETWORKS), directory, "sigla_uf"
    )
    exploded = enriched.withColumn("rede", F.explode(covering_codes("rede")))
    pooled = exploded.groupBy(*join_keys).agg(*rollup_sum_aggs())
    return _join_published_and_pooled(
        get_published_rates(results, "sigla_uf", NETWORKS_BY_CODE),
        pooled,
        join_keys,
        "computed_rate",
    )


def _join_published_and_pooled(
    published: DataFrame,
    pooled: DataFrame,
    join_keys: list[str],
    rate_alias: str,
    counts: Iterable[str] = (),
) -> DataFrame:
    return published.join(pooled, join_keys, "left").select(
        *join_keys,
        "published_rate",
        F.zeroifnull("qtd_alunos").alias("pupils"),
        *(F.zeroifnull(column).alias(column) for column in counts),
        rate().alias(rate_alias),
        rounded_difference(rate(), "published_rate").alias("difference"),
    )


def reconcile_municipal_rates(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare computed and published municipal rates, including those found on one side only."""
    lake = Lake(spark, raw_dir, lake_dir)
    return compare_municipal_rates(lake.get(INDICATOR), lake.get(MUNICIPAL_RESULTS))


def reconcile_public_aggregate(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare each published public-network rate with the rate recomputed from pupil records."""
    lake = Lake(spark, raw_dir, lake_dir)
    return compare_public_aggregate(lake.get(INDICATOR), lake.get(MUNICIPAL_RESULTS))


def reconcile_state_rates(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Check each published state rate, atomic or aggregate, against the pupils it covers."""
    lake = Lake(spark, raw_dir, lake_dir)
    published = clean_state_results(lake.raw("uf"))
    return compare_state_rates(lake.get(INDICATOR), published, lake.get(DIRECTORY))
