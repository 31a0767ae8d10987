"""The municipality directory, the only table that maps municipalities to states and regions."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.joins import skew_join_dimension
from cartilha.sources.lake import Lake, Table
from cartilha.sources.schemas import RAW_SCHEMAS

# Municipality attributes used in analytic tables.
LOCATION_COLUMNS = ("nome AS nome_municipio", "sigla_uf", "nome_uf", "nome_regiao")
TERRITORY_COLUMNS = ("nome_regiao", "capital_uf", "amazonia_legal")

# Rows with the same ID are identical. Deduplicating on the ID alone allows column pruning in joins.
DIRECTORY = Table(
    "silver",
    "diretorio_municipio_tratado",
    RAW_SCHEMAS["diretorio_municipio"],
    lambda lake: lake.raw("diretorio_municipio").dropDuplicates(["id_municipio"]),
)


def with_location_columns(
    summary: DataFrame, directory: DataFrame, *columns: str
) -> DataFrame:
    """Add directory columns to a table with few rows per municipality; null if unmatched."""
    return summary.join(
        directory.selectExpr("id_municipio", *columns), "id_municipio", "left"
    )


def with_state(
    df: DataFrame, directory: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add `sigla_uf` to pupil or school rows, which may be heavily skewed by municipality.

    `census` is passed through to `skew_join_dimension`.
    """
    state_lookup = directory.select("id_municipio", "sigla_uf")
    return skew_join_dimension(df, state_lookup, ["id_municipio"], census=census)


def silver_directory(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the directory, deduplicated to prevent join fan-out."""
    return Lake(spark, raw_dir, lake_dir).rebuild(DIRECTORY)
