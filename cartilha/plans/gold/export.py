"""Export the municipal indicator for consumers outside the lake."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.plans.silver.indicator import INDICATOR
from cartilha.sources.lake import Lake, Table

EXPORT_COLUMN_NAMES = {
    "qtd_alunos": "total_alunos",
    "indicador_alfabetizacao": "indicador",
}

EXPORT = Table(
    "gold",
    "indicador_municipio",
    """
    ano bigint, id_municipio string, rede string, total_alunos bigint, peso_total double,
    peso_alfabetizados double, indicador double
    """,
    lambda lake: lake.ensure(INDICATOR).withColumnsRenamed(EXPORT_COLUMN_NAMES),
)


def gold_indicator_export(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export the stored municipal indicator as Parquet with the column names consumers expect."""
    return Lake(spark, raw_dir, lake_dir).rebuild(EXPORT)
