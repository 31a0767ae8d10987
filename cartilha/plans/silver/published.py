"""Officially published results for municipalities and states."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.text import read_integer, read_number, standard_code
from cartilha.sources.lake import Lake, Table
from cartilha.sources.schemas import PUBLISHED_METRICS, ddl_fields


def cast_results(raw_df: DataFrame) -> DataFrame:
    """Cast the grade and published metrics to numeric types. Unparseable values become null."""
    metrics = {
        name: read_number(name) for name in raw_df.columns if name in PUBLISHED_METRICS
    }
    return raw_df.withColumns(metrics | {"serie": read_integer("serie")})


def clean_state_results(raw_df: DataFrame) -> DataFrame:
    """Cast the state results and normalize their state codes."""
    return cast_results(raw_df).withColumn("sigla_uf", standard_code("sigla_uf"))


def get_published_rates(
    results: DataFrame, location_key: str, networks: Iterable[str]
) -> DataFrame:
    """Return the highest published rate and row count per non-null year, location and network."""
    key_columns = ["ano", location_key, "rede"]
    filtered = results.filter(F.col("rede").isin(*networks)).dropna(subset=key_columns)
    return filtered.groupBy(*key_columns).agg(
        F.max("taxa_alfabetizacao").alias("published_rate"),
        F.count("*").alias("published_rows"),
    )


MUNICIPAL_RESULTS = Table(
    "silver",
    "municipio_tratado",
    f"""
    ano bigint, id_municipio string, serie bigint, rede string,
    {ddl_fields("double", *PUBLISHED_METRICS)}
    """,
    lambda lake: cast_results(lake.raw("municipio")),
)

STATES = Table(
    "silver",
    "uf_tratado",
    "ano bigint, sigla_uf string, rede string, serie bigint",
    lambda lake: clean_state_results(lake.raw("uf")),
)


def silver_municipal_results(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the published municipal rates, mean scores and level shares as numeric columns."""
    return Lake(spark, raw_dir, lake_dir).rebuild(MUNICIPAL_RESULTS)


def silver_states(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the normalized keys of the published state results."""
    return Lake(spark, raw_dir, lake_dir).rebuild(STATES)
