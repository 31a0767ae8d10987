"""Ingest batch sources into the bronze layer without modifying values or dropping rows."""

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.reshape import union_by_name
from cartilha.session import run_concurrently, smaller_scan_partitions
from cartilha.sources import files
from cartilha.sources.lake import Lake
from cartilha.sources.registry import Source, load_active_sources

log = logging.getLogger(__name__)

BRONZE = "bronze"

# Streamed pupils are stored in a separate bronze directory to preserve each row's lineage.
STREAMED_PUPILS = Source("alunos_streaming", partition_column="ano")
STREAMED = (BRONZE, STREAMED_PUPILS.name)

# Batch id used in that directory for submissions that were landed outside the lake.
EXTERNAL_BATCH = "adopted"


def ingest_source(lake: Lake, source: Source) -> DataFrame:
    """Overwrite a bronze table from its source and read it back.

    Year partitions no longer in the source are deleted unless the source sets `keep_history`.
    Rows with a null year get their own partition. The write involves no shuffle or sort.
    """
    source_df, table_path = _read_for_ingestion(lake, source)
    partition_columns = [
        name for name in source_df.columns if name == source.partition_column
    ]
    with files.without_write_sort(source_df, partition_columns) as output_df:
        if partition_columns and source.keep_history:
            files.partition_overwrite_writer(output_df, *partition_columns).parquet(
                table_path
            )
            lake.refresh_names(BRONZE, source.name)
        else:
            lake.replace(
                files.overwrite_writer(output_df)
                .partitionBy(*partition_columns)
                .parquet,
                BRONZE,
                source.name,
            )
    log.info("landed %s with the columns %s", source.name, ", ".join(source_df.columns))
    return lake.spark.read.schema(source_df.schema).parquet(table_path)


def ingest_sources(lake: Lake, sources: Iterable[Source]) -> dict[Source, DataFrame]:
    """Ingest multiple sources concurrently."""
    spark = lake.spark
    with smaller_scan_partitions(spark):
        return dict(
            run_concurrently(
                spark, lambda source: (source, ingest_source(lake, source)), sources
            )
        )


def ingest_year(lake: Lake, source: Source, year: int) -> DataFrame:
    """Overwrite one year partition from the source and read the full bronze table back."""
    source_df, table_path = _read_for_ingestion(lake, source)
    partition_column = source.partition_column
    if partition_column not in source_df.columns:
        raise ValueError(f"{source.name} is not split by year")
    year_df = source_df.filter(F.col(partition_column) == year).drop(partition_column)
    lake.settle(BRONZE, source.name)
    lake.replace(
        files.overwrite_writer(year_df).parquet,
        BRONZE,
        source.name,
        f"{partition_column}={year:d}",
    )
    lake.refresh_names(BRONZE, source.name)
    return lake.spark.read.schema(source_df.schema).parquet(table_path)


def ensure_streamed_folder(lake: Lake) -> str:
    """Return the streamed pupils directory, creating it if needed.

    Any interrupted overwrite of a year partition is recovered first.
    """
    for pending_path in files.matching(lake.spark, lake.workspace(*STREAMED, "ano=*")):
        lake.settle(*STREAMED, pending_path.rpartition("/")[2])
    files.make_folder(lake.spark, lake.path(*STREAMED))
    return lake.path(*STREAMED)


def sync_external_submissions(lake: Lake) -> None:
    """Sync submissions landed outside this lake into its streamed pupils directory.

    They are stored as a dedicated batch, which is replaced whenever their files change.
    Batches ingested by the lake itself are preserved.
    """
    spark = lake.spark
    name = STREAMED_PUPILS.name
    table_path = ensure_streamed_folder(lake)
    fingerprint = lake.sources.fingerprint(name)
    marker_path = lake.path("_progress", EXTERNAL_BATCH, "release")
    if is_source_in_place(lake, name) or fingerprint in (
        None,
        files.read_text_file(spark, marker_path),
    ):
        return
    source_df = lake.raw(name)
    staging_path = lake.path(
        "_progress", EXTERNAL_BATCH, uuid.uuid4().hex, EXTERNAL_BATCH
    )
    with files.without_write_sort(source_df, ["ano"]) as output_df:
        files.stage_batch(output_df, staging_path, ["ano"])
    files.write_text_file(spark, marker_path, "")
    for old_batch_path in files.matching(
        spark, f"{table_path}/*/{files.BATCH_COLUMN}={EXTERNAL_BATCH}"
    ):
        files.archive_folder(
            spark,
            old_batch_path,
            lake.workspace(*STREAMED, old_batch_path.split("/")[-2]),
        )
    files.append_exactly_once(source_df, table_path, staging_path, ["ano"])
    files.write_text_file(spark, marker_path, fingerprint)
    lake.refresh_names(*STREAMED)


def is_source_in_place(lake: Lake, name: str) -> bool:
    """Return whether a raw table's source path is the same as its bronze target path."""
    source_path = lake.sources.path(name)
    target_path = lake.path(BRONZE, name)
    return files.qualify_path(lake.spark, source_path) == files.qualify_path(
        lake.spark, target_path
    )


def _read_for_ingestion(lake: Lake, source: Source) -> tuple[DataFrame, str]:
    if not source.table and is_source_in_place(lake, source.name):
        raise ValueError(f"{source.name} can't be landed onto itself")
    return source.read(lake.sources), lake.path(BRONZE, source.name)


def bronze_batch_ingest(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Ingest every active registry source as Parquet and return row counts per source and year."""
    ingested = ingest_sources(
        Lake(spark, raw_dir, lake_dir), load_active_sources(registry).values()
    )
    combined = union_by_name(
        df.selectExpr(
            f"'{source.name}' AS source_name",
            f"bigint({'ano' if 'ano' in df.columns else 'NULL'}) AS ano",
            f"{len(df.columns)}L AS column_count",
        )
        for source, df in ingested.items()
    )
    counts = combined.groupBy("source_name", "ano", "column_count").count()
    return counts.selectExpr("source_name", "ano", "count AS row_count", "column_count")


def bronze_reload_year(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    year: int = 2024,
    registry: str | None = None,
) -> DataFrame:
    """Reload one year of pupils, leaving all other year partitions untouched.

    Returns the table's total and scored row counts per year and municipality after the reload.
    """
    pupils = ingest_year(
        Lake(spark, raw_dir, lake_dir), load_active_sources(registry)["alunos"], year
    )
    return pupils.groupBy("ano", "id_municipio").agg(
        F.count("*").alias("row_count"), F.count("proficiencia").alias("scored_rows")
    )
