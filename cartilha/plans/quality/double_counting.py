"""Checks for rows that would double-count pupils when aggregated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.networks import (
    AGGREGATE_NETWORKS,
    ATOMIC_NETWORKS,
    coverage_bitmask,
)
from cartilha.operators.joins import skew_join_dimension
from cartilha.plans.silver.consolidated import CONSOLIDATED
from cartilha.plans.silver.indicator import INDICATOR_KEY
from cartilha.session import materialize
from cartilha.sources.lake import Lake

# Maps each source that can cause join fan-out in the consolidated table to the column it adds.
FAN_OUT_SOURCES = {
    "state_targets": "meta_uf",
    "national_targets": "meta_brasil",
    "municipal_targets": "meta_alfabetizacao",
    "published_rates": "taxa_alfabetizacao",
}


def get_network_levels(results: DataFrame) -> DataFrame:
    """Summarize the network hierarchy levels present for each year and municipality."""
    codes = results.select("ano", "id_municipio", "rede").distinct()
    atomic_count = F.count_if(F.col("rede").isin(*ATOMIC_NETWORKS))
    aggregate_count = F.count_if(F.col("rede").isin(*AGGREGATE_NETWORKS))
    # The sum of the bitmasks exceeds their bitwise OR if and only if two codes share a bit.
    has_overlap = F.sum(coverage_bitmask("rede")) > F.bit_or(coverage_bitmask("rede"))
    return codes.groupBy("ano", "id_municipio").agg(
        atomic_count.alias("atomic_codes"),
        aggregate_count.alias("aggregate_codes"),
        (F.count("*") - atomic_count - aggregate_count).alias("unknown_codes"),
        ((atomic_count > 0) & (aggregate_count > 0)).alias("mixed_levels"),
        has_overlap.eqNullSafe(True).alias("double_counts"),
    )


def find_duplicate_consolidated_keys(consolidated: DataFrame) -> DataFrame:
    """Find duplicate indicator keys per target year and count each source's distinct values.

    Multiple distinct counts expand their input rows, so they run only on the duplicate keys.
    """
    key_columns = [*INDICATOR_KEY, "ano_meta"]
    df = materialize(
        consolidated.select(*key_columns, *FAN_OUT_SOURCES.values(), "qtd_alunos")
    )
    duplicate_keys = df.groupBy(*key_columns).count().filter("count > 1")
    duplicates = skew_join_dimension(
        df, duplicate_keys, key_columns, "inner", match_nulls=True, counted_in="count"
    )
    return duplicates.groupBy(*key_columns).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_distinct(column).alias(source)
            for source, column in FAN_OUT_SOURCES.items()
        ),
        (F.max("qtd_alunos") * (F.count("*") - 1)).alias("overcounted_pupils"),
    )


def check_network_levels(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag the municipality-years whose published rows mix or overlap network levels."""
    return get_network_levels(Lake(spark, raw_dir, lake_dir).raw("municipio"))


def check_consolidated_grain(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find duplicate keys in the consolidated table and the source that caused each fan-out."""
    return find_duplicate_consolidated_keys(
        Lake(spark, raw_dir, lake_dir).get(CONSOLIDATED)
    )
