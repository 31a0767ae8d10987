"""Municipal, state and national literacy targets.

A target has two years: `ano_meta`, the year in which it should be met, and `ano_referencia`,
the year of the report that published it. Later reports may revise a target or leave it null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.networks import MUNICIPAL, decode_network, applicable_networks
from cartilha.operators.ranking import deduplicate_by_key
from cartilha.operators.reshape import unpivot_non_null
from cartilha.sources.lake import Lake, Table
from cartilha.sources.schemas import TARGET_COLUMN_YEARS

# The latest report takes precedence; ties are broken by the highest target value.
PRECEDENCE_COLUMNS = ("ano_referencia", "meta_alfabetizacao")


def unpivot_targets(reports_df: DataFrame) -> DataFrame:
    """Unpivot wide reports to one row per non-null target, mapping network labels to codes."""
    decoded_df = reports_df.withColumn("rede", decode_network("rede"))
    renamed_df = decoded_df.withColumnRenamed("ano", "ano_referencia")
    return unpivot_non_null(
        renamed_df, TARGET_COLUMN_YEARS, "ano_meta", "meta_alfabetizacao"
    )


def get_effective_targets(targets_df: DataFrame, *location_columns: str) -> DataFrame:
    """Return the latest target per location, network and target year. Nulls never override it."""
    keys = [*location_columns, "rede", "ano_meta"]
    return deduplicate_by_key(
        targets_df.select(*keys, *PRECEDENCE_COLUMNS), keys, PRECEDENCE_COLUMNS
    )


def get_network_targets(targets_df: DataFrame, network: str = MUNICIPAL) -> DataFrame:
    """Return one network's effective target per municipality and target year."""
    network_df = get_effective_targets(
        targets_df.filter(F.col("rede") == network), "id_municipio"
    )
    return network_df.select("id_municipio", "ano_meta", "meta_alfabetizacao")


def explode_targets_by_network(targets_df: DataFrame) -> DataFrame:
    """Explode state or national targets to one row per applicable `rede`.

    `is_own` is true for a network's own target and false for an inherited public-network target.
    """
    exploded_df = targets_df.withColumn(
        "served", F.explode(applicable_networks("rede"))
    )
    return exploded_df.selectExpr(
        "* EXCEPT (rede, served)", "served AS rede", "served = rede AS is_own"
    )


MUNICIPAL_TARGETS = Table(
    "silver",
    "meta_municipio_tratada",
    """
    ano_referencia bigint, id_municipio string, rede string, taxa_alfabetizacao double,
    nivel_alfabetizacao string, percentual_participacao double, ano_meta bigint,
    meta_alfabetizacao double
    """,
    lambda lake: unpivot_targets(lake.raw("meta_alfabetizacao_municipio")),
)

STATE_TARGETS = Table(
    "silver",
    "meta_uf_tratada",
    """
    ano_referencia bigint, sigla_uf string, rede string, taxa_alfabetizacao double,
    percentual_participacao double, ano_meta bigint, meta_alfabetizacao double
    """,
    lambda lake: unpivot_targets(lake.raw("meta_alfabetizacao_uf")),
)

NATIONAL_TARGETS = Table(
    "silver",
    "meta_brasil_tratada",
    """
    ano_referencia bigint, rede string, taxa_alfabetizacao double,
    percentual_participacao double, ano_meta bigint, meta_alfabetizacao double
    """,
    lambda lake: unpivot_targets(lake.raw("meta_alfabetizacao_brasil")),
)


def silver_municipal_targets(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the municipal targets with one row per report and target year."""
    return Lake(spark, raw_dir, lake_dir).rebuild(MUNICIPAL_TARGETS)


def silver_state_targets(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the state targets with one row per report and target year."""
    return Lake(spark, raw_dir, lake_dir).rebuild(STATE_TARGETS)


def silver_national_targets(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the national targets with one row per report and target year."""
    return Lake(spark, raw_dir, lake_dir).rebuild(NATIONAL_TARGETS)


def current_municipal_targets(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the latest reported target per municipality, network and target year."""
    return get_effective_targets(
        Lake(spark, raw_dir, lake_dir).get(MUNICIPAL_TARGETS), "id_municipio"
    )
