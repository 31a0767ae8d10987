"""Register the silver and gold tables in the catalog for dashboards and SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.profile import summarise_tables
from cartilha.plans.gold.build import BUILD_ORDER
from cartilha.plans.silver.build import STAGES
from cartilha.session import run_concurrently
from cartilha.sources.catalog import ensure_database, register_external_table
from cartilha.sources.lake import Lake, Table


def register_derived_tables(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None, *, prefix: str = ""
) -> DataFrame:
    """Register external tables `silver.NAME` and `gold.NAME` without copying data.

    Missing or stale tables are built first. `prefix` is prepended to both database names.
    Returns each table's row count, queried through the catalog.
    """
    lake = Lake(spark, raw_dir, lake_dir)

    def register_table(table: Table) -> tuple[str, DataFrame]:
        lake.ensure(table)
        name = f"{prefix}{table.layer}.{table.name}"
        path = lake.path(table.layer, table.name)
        return name, register_external_table(
            lake, name, path, table.schema, table.partition_by
        )

    for layer in ("silver", "gold"):
        ensure_database(lake, prefix + layer)
    silver_tables = [
        entry
        for stage in STAGES
        for entry in run_concurrently(spark, register_table, stage)
    ]
    return summarise_tables(dict([*silver_tables, *map(register_table, BUILD_ORDER)]))
