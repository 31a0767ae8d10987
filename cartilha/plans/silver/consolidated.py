"""The consolidated table: indicators joined with locations, published results and targets.

Each indicator has one row per target year in that year's report, and fans out further if a source
has duplicate keys or a network has both its own and a public target. Never sum pupil counts or
weights from this table; use the indicator table instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import rounded_difference
from cartilha.functions.networks import MUNICIPAL
from cartilha.operators.joins import skew_join_details
from cartilha.plans.silver.directory import (
    DIRECTORY,
    LOCATION_COLUMNS,
    with_location_columns,
)
from cartilha.plans.silver.indicator import INDICATOR, INDICATOR_KEY
from cartilha.plans.silver.published import MUNICIPAL_RESULTS
from cartilha.plans.silver.targets import (
    MUNICIPAL_TARGETS,
    NATIONAL_TARGETS,
    STATE_TARGETS,
    explode_targets_by_network,
)
from cartilha.sources.lake import Lake, Table
from cartilha.sources.schemas import PUBLISHED_METRICS, ddl_fields

SERVED_COLUMNS = (
    "ano",
    "id_municipio",
    "nome_municipio",
    "indicador_alfabetizacao",
    "taxa_alfabetizacao",
    "ano_meta",
    "meta_alfabetizacao",
    "meta_uf",
    "meta_brasil",
    "diferenca_meta",
)


def consolidate(
    indicator: DataFrame,
    published: DataFrame,
    directory: DataFrame,
    municipal_targets: DataFrame,
    state_targets: DataFrame,
    national_targets: DataFrame,
) -> DataFrame:
    """Left join locations, published results and targets onto each indicator row.

    State and national targets join on the municipal target's year, so they are null without it.
    """
    targets = municipal_targets.drop("taxa_alfabetizacao").selectExpr(
        "*", "ano_referencia AS ano"
    )
    df = with_location_columns(
        indicator, directory, *LOCATION_COLUMNS, "capital_uf", "amazonia_legal", "ddd"
    )
    df = skew_join_details(df, published.drop("serie"), INDICATOR_KEY)
    df = skew_join_details(df, targets, INDICATOR_KEY)
    df = _join_parent_targets(df, state_targets, "meta_uf", "sigla_uf")
    df = _join_parent_targets(df, national_targets, "meta_brasil")
    return df.withColumn(
        "diferenca_meta",
        rounded_difference("indicador_alfabetizacao", "meta_alfabetizacao"),
    )


def _join_parent_targets(
    df: DataFrame, targets: DataFrame, target_alias: str, *location_keys: str
) -> DataFrame:
    join_keys = [*location_keys, "rede", "ano_referencia", "ano_meta"]
    network_targets = explode_targets_by_network(targets).selectExpr(
        *join_keys, f"meta_alfabetizacao AS {target_alias}"
    )
    return df.join(network_targets, join_keys, "left")


_INPUTS = (
    INDICATOR,
    MUNICIPAL_RESULTS,
    DIRECTORY,
    MUNICIPAL_TARGETS,
    STATE_TARGETS,
    NATIONAL_TARGETS,
)

CONSOLIDATED = Table(
    "silver",
    "consolidado_municipio",
    f"""
    ano bigint, id_municipio string, rede string, nome_municipio string, sigla_uf string,
    nome_uf string, nome_regiao string, capital_uf int, amazonia_legal int, ddd string,
    qtd_alunos bigint, peso_total double, peso_alfabetizados double,
    indicador_alfabetizacao double, {ddl_fields("double", *PUBLISHED_METRICS)},
    ano_referencia bigint, ano_meta bigint, meta_alfabetizacao double,
    percentual_participacao double, nivel_alfabetizacao string, meta_uf double,
    meta_brasil double, diferenca_meta double
    """,
    lambda lake: consolidate(*map(lake.get, _INPUTS)),
    partition_by=("ano",),
    cluster_by=("id_municipio", "sigla_uf", "rede"),
)


def silver_consolidated(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the wide table of indicators, locations, results and targets, partitioned by year."""
    return Lake(spark, raw_dir, lake_dir).rebuild(CONSOLIDATED)


def consolidated_year_state_read(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    year: int = 2024,
    state: str = "AC",
    network: str = MUNICIPAL,
) -> DataFrame:
    """Read one year, state and network from the stored consolidated table.

    Only that year's partition and the required columns are scanned. The table is built if missing.
    """
    consolidated = Lake(spark, raw_dir, lake_dir).ensure(CONSOLIDATED)
    predicate = (
        (F.col("ano") == year)
        & (F.col("sigla_uf") == state)
        & (F.col("rede") == network)
    )
    return consolidated.filter(predicate).select(*SERVED_COLUMNS)
