"""Compact the small files written by the landing job.

The landing checkpoint tracks input files rather than output files, so it stays valid. A downstream
stream reading the landing directory would treat compacted files as new data, so compact after the
collection period ends or before such a stream first starts.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.reshape import union_with_label
from cartilha.plans.bronze.ingest import (
    EXTERNAL_BATCH,
    STREAMED,
    STREAMED_PUPILS,
    ensure_streamed_folder,
)
from cartilha.session import materialize, run_concurrently
from cartilha.sources import files
from cartilha.sources.lake import Lake, read_parquet
from cartilha.sources.schemas import RAW_SCHEMAS
from cartilha.streaming.feeds import Pacing
from cartilha.streaming.landing import land_submissions, read_landed_submissions

SMALL_FILES_CONFIG = Pacing(file_events=1000)


def get_file_stats(landed_df: DataFrame) -> DataFrame:
    """Return a stored table's `row_count`, `file_count` and `largest_file` (in rows) per year."""
    rows_per_file_df = landed_df.groupBy("ano", "_metadata.file_path").count()
    return rows_per_file_df.groupBy("ano").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.max("count").alias("largest_file"),
    )


def compact_landed_files(lake: Lake, max_records_per_file: int) -> None:
    """Rewrite each year partition that has an oversized file or over twice the minimum file count.

    A partition is replaced only after its compacted files are fully written, so an interrupted run
    is safe to retry. Externally ingested submissions stay in separate files because their source
    may replace them.
    """
    if max_records_per_file < 1:
        raise ValueError("a file holds at least one event")
    schema = f"{RAW_SCHEMAS[STREAMED_PUPILS.name]}, {files.BATCH_COLUMN} string"
    landed_df = read_parquet(lake.spark, ensure_streamed_folder(lake), schema)
    batch_id = F.when(
        F.col(files.BATCH_COLUMN) == EXTERNAL_BATCH, EXTERNAL_BATCH
    ).otherwise("compacted")

    def write_compacted_files(
        year: int | None, min_file_count: int, output_path: str
    ) -> None:
        year_df = landed_df.filter(F.col("ano").eqNullSafe(year)).drop("ano")
        writer = files.overwrite_writer(
            year_df.withColumn(files.BATCH_COLUMN, batch_id).repartition(min_file_count)
        )
        writer.option("maxRecordsPerFile", max_records_per_file).partitionBy(
            files.BATCH_COLUMN
        ).parquet(output_path)

    def compact_partition(file_stats: tuple) -> None:
        year, row_count, file_count, largest_file_rows = file_stats
        min_file_count = math.ceil(row_count / max_records_per_file)
        if year is not None and (
            largest_file_rows > max_records_per_file or file_count > 2 * min_file_count
        ):
            lake.replace(
                partial(write_compacted_files, year, min_file_count),
                *STREAMED,
                f"ano={year:d}",
            )

    run_concurrently(lake.spark, compact_partition, get_file_stats(landed_df).collect())
    lake.refresh_names(*STREAMED)


def stream_land_and_compact(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    compacted_events: int = 1_000_000,
    pacing: Pacing = SMALL_FILES_CONFIG,
) -> DataFrame:
    """Land pending messages, compact the landed files, then land any newly arrived messages.

    Returns row counts, distinct pupil counts and file statistics per year after each stage.
    """
    lake = Lake(spark, raw_dir, lake_dir)

    def snapshot_stats() -> DataFrame:
        landed_df = read_landed_submissions(lake)
        pupil_counts_df = landed_df.groupBy("ano").agg(
            F.count_distinct("id_aluno").alias("pupils")
        )
        stats_df = get_file_stats(landed_df).join(pupil_counts_df, "ano")
        return materialize(
            stats_df.select("ano", "row_count", "pupils", "file_count", "largest_file")
        )

    land_submissions(lake, pacing)
    stats_by_stage = {"landed": snapshot_stats()}
    compact_landed_files(lake, compacted_events)
    stats_by_stage["compacted"] = snapshot_stats()
    land_submissions(lake, pacing)
    return union_with_label(stats_by_stage | {"resumed": snapshot_stats()}, "stage")
