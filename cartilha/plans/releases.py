"""Updating a lake to a new source release and migrating a lake built by another tool."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.reshape import union_with_label
from cartilha.plans.gold.attainment import ATTAINMENT, STATE_SUMMARY
from cartilha.plans.refresh import end_to_end_refresh
from cartilha.plans.silver.indicator import INDICATOR, INDICATOR_KEY
from cartilha.plans.silver.published import MUNICIPAL_RESULTS
from cartilha.plans.silver.pupils import PUPILS
from cartilha.session import materialize, run_concurrently
from cartilha.sources import files
from cartilha.sources.catalog import ensure_database, register_external_table
from cartilha.sources.lake import Lake, Table

# In dependency order, from pupils to the target summary; each table builds on the previous one.
TARGET_PIPELINE_TABLES = (PUPILS, INDICATOR, ATTAINMENT, STATE_SUMMARY)

_COMPARED_COLUMNS = {
    "indicator": "indicador_alfabetizacao",
    "target": "meta_alfabetizacao",
    "met": "atingiu_meta",
}


def diff_attainment(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the target attainment rows added, removed or revised between two versions."""
    join_keys = ["ano", "id_municipio"]
    versions = {"before": before, "after": after}
    old, new = (
        df.select(*join_keys, F.struct(*_COMPARED_COLUMNS.values()).alias(version))
        for version, df in versions.items()
    )
    change_type = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed")
    return (
        old.join(new, join_keys, "full")
        .filter("NOT before <=> after")
        .select(
            *join_keys,
            change_type.otherwise("revised").alias("change_type"),
            *(
                F.col(version)[column].alias(f"{name}_{version}")
                for name, column in _COMPARED_COLUMNS.items()
                for version in versions
            ),
        )
    )


def rebuild_in_order(
    lake: Lake, tables: Sequence[Table] = TARGET_PIPELINE_TABLES
) -> None:
    """Rebuild the tables sequentially. If one fails, it and all later tables stay unchanged."""
    for table in tables:
        lake.rebuild(table)


def count_stored_rows_by_year(
    lake: Lake, tables: Sequence[Table] = TARGET_PIPELINE_TABLES
) -> DataFrame:
    """Snapshot the yearly row counts of the tables as currently stored, even if stale."""
    years = union_with_label(
        {table.name: lake.stored(table).select("ano") for table in tables}
    )
    return materialize(
        years.groupBy("table_name", "ano").agg(F.count("*").alias("row_count"))
    )


def refresh_and_compare(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    prefix: str = "",
    registry: str | None = None,
) -> DataFrame:
    """Refresh the lake from a new release and list the published results that it changes.

    Both versions are read by table name from the `prefix` + gold database, as dashboards do.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    database = prefix + ATTAINMENT.layer
    table_name = f"{database}.{ATTAINMENT.name}"
    path = lake.path(ATTAINMENT.layer, ATTAINMENT.name)
    lake.settle(ATTAINMENT.layer, ATTAINMENT.name)
    files.make_folder(spark, path)
    ensure_database(lake, database)
    before = materialize(
        register_external_table(lake, table_name, path, ATTAINMENT.schema, ())
    )
    end_to_end_refresh(spark, raw_dir, lake.root, registry=registry)
    return materialize(diff_attainment(before, spark.table(table_name)))


def indicator_beside_published(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the pupils and published results, and join each indicator to its published rate.

    Intended as an initial check of externally produced raw tables. If a key has several published
    rates, the highest is used.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    _, results = run_concurrently(spark, lake.rebuild, (PUPILS, MUNICIPAL_RESULTS))
    rates = results.groupBy(*INDICATOR_KEY).agg(
        F.max("taxa_alfabetizacao").alias("published_rate")
    )
    computed = lake.rebuild(INDICATOR).select(
        *INDICATOR_KEY, "qtd_alunos", "indicador_alfabetizacao"
    )
    return computed.join(rates, list(INDICATOR_KEY), "left")
