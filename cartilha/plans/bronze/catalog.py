"""Register bronze directories as external catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cartilha.operators.reshape import union_by_name
from cartilha.plans.bronze.ingest import (
    BRONZE,
    STREAMED_PUPILS,
    sync_external_submissions,
    is_source_in_place,
    ingest_source,
)
from cartilha.session import run_concurrently
from cartilha.sources import files
from cartilha.sources.catalog import ensure_database, register_external_table
from cartilha.sources.lake import Lake
from cartilha.sources.registry import Source, load_active_sources
from cartilha.sources.schemas import RAW_SCHEMAS

# Partition columns need explicit types because directory names carry no type information.
_PARTITION_FIELDS = {
    "ano": StructField("ano", LongType()),
    files.BATCH_COLUMN: StructField(files.BATCH_COLUMN, StringType()),
}


def _ingest_and_locate(lake: Lake, source: Source) -> tuple[str, StructType]:
    table_path = lake.path(BRONZE, source.name)
    if source == STREAMED_PUPILS:
        sync_external_submissions(lake)
        return table_path, _declared_schema(source)
    if not source.table and is_source_in_place(lake, source.name):
        return _locate_in_place(lake, source)
    return table_path, ingest_source(lake, source).schema


def _locate_in_place(lake: Lake, source: Source) -> tuple[str, StructType]:
    inferred_schema = lake.sources.discovered(source.name, mergeSchema=True)
    return lake.sources.path(source.name), inferred_schema or _declared_schema(source)


def _declared_schema(source: Source) -> StructType:
    schema = StructType.fromDDL(RAW_SCHEMAS[source.name])
    return (
        schema.add(_PARTITION_FIELDS[files.BATCH_COLUMN])
        if source == STREAMED_PUPILS
        else schema
    )


def _register_table(
    lake: Lake,
    source: Source,
    table_name: str,
    table_path: str,
    source_schema: StructType,
) -> DataFrame:
    schema = StructType(
        [_PARTITION_FIELDS.get(field.name, field) for field in source_schema]
    )
    is_unpartitioned = files.is_file(lake.spark, table_path) or files.matching(
        lake.spark, f"{table_path}/*.parquet"
    )
    candidate_columns = (
        () if is_unpartitioned else (source.partition_column, files.BATCH_COLUMN)
    )
    partition_columns = [name for name in candidate_columns if name in schema.names]
    year_expr = "ano" if "ano" in schema.names else "bigint(NULL)"
    return register_external_table(
        lake, table_name, table_path, schema.toDDL(), partition_columns
    ).selectExpr(
        f"'{source.name}' AS table_name",
        f"{bool(partition_columns)} AS is_partitioned",
        "count(*) AS row_count",
        f"min({year_expr}) AS first_year",
        f"max({year_expr}) AS last_year",
    )


def bronze_register_tables(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    database: str = BRONZE,
    registry: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Ingest the sources and register each bronze directory as a table named after its source.

    Whenever batch pupils are registered, streamed pupils are registered as a separate table with
    an extra `batch` column. With `in_place`, ingestion is skipped and the sources found in
    `raw_dir` are registered at their current location. Returns each table's row count and year
    range, queried through the catalog.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    sources = load_active_sources(registry)
    if "alunos" in sources:
        sources[STREAMED_PUPILS.name] = STREAMED_PUPILS
    selected_sources = list(sources.values())
    if in_place:
        selected_sources = [
            source
            for source in selected_sources
            if files.exists(spark, lake.sources.path(source.name))
        ]
    if not selected_sources:
        raise ValueError(f"{raw_dir} holds none of the registry's sources")

    def register_source(source: Source) -> DataFrame:
        path_and_schema = (
            _locate_in_place(lake, source)
            if in_place
            else _ingest_and_locate(lake, source)
        )
        return _register_table(
            lake, source, f"{database}.{source.name}", *path_and_schema
        )

    ensure_database(lake, database)
    return union_by_name(run_concurrently(spark, register_source, selected_sources))
