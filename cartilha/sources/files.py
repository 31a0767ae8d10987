"""File utilities for any Hadoop-compatible file system.

Table operations work on whole directories and never iterate over individual data files.
"""

import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cartilha.session import in_own_session

SUCCESS_MARKER = "_SUCCESS"

# Innermost partition column of tables that are appended to in batches.
BATCH_COLUMN = "batch"

# Maximum concurrent output file writers per task. Each buffers at most one encoded row group.
MAX_OPEN_FILES = 16


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path including its scheme, independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path under `folder`: `NAME.parquet` if it exists, otherwise `NAME`."""
    parquet_path = f"{folder}/{name}.parquet"
    return parquet_path if exists(spark, parquet_path) else f"{folder}/{name}"


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash a table's file paths, sizes and modification times. Return None if it does not exist."""
    if not exists(spark, path):
        return None
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    (digest,) = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{(digest or 0) % 2**64:016x}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the success marker of a completed `overwrite_writer` write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites a whole directory and adds a success marker on completion."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def partition_overwrite_writer(df: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(column)


def without_write_sort(
    df: DataFrame, partition_by: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields `df` configured to skip the sort in partitioned writes.

    By default, Spark sorts each task's rows before writing. It still falls back to sorting the
    remaining rows once a task reaches `MAX_OPEN_FILES` partitions.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    return in_own_session(df, settings) if partition_by else nullcontext(df)


def replace_folder(
    spark: SparkSession, folder: str, workspace: str, fill: Callable[[str], None]
) -> None:
    """Call `fill` to write a staging directory under `workspace`, then swap it in for `folder`.

    If the write fails, `folder` is unchanged. The old version is archived in `workspace/earlier`.
    """
    finish_folder_replacement(spark, folder, workspace)
    staging_path = f"{workspace}/draft-{uuid.uuid4().hex}"
    ready_path = f"{workspace}/ready"
    if exists(spark, ready_path):
        archive_folder(spark, ready_path, workspace)
    try:
        fill(staging_path)
    except BaseException:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        fs.delete(hadoop_path, True)
        raise
    move(spark, staging_path, ready_path)
    if exists(spark, folder):
        archive_folder(spark, folder, workspace)
    finish_folder_replacement(spark, folder, workspace)


def finish_folder_replacement(spark: SparkSession, folder: str, workspace: str) -> None:
    """Move a fully written replacement into place if one is pending and `folder` does not exist."""
    if exists(spark, f"{workspace}/ready") and not exists(spark, folder):
        move(spark, f"{workspace}/ready", folder)


def archive_folder(spark: SparkSession, folder: str, workspace: str) -> None:
    """Move a superseded directory to a timestamped path under `workspace/earlier`."""
    archive_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    move(spark, folder, f"{workspace}/earlier/{archive_name}")


def stage_batch(
    df: DataFrame,
    staging_path: str,
    partition_by: Sequence[str] = (),
    file_rows: int | None = None,
) -> None:
    """Write a batch to `staging_path` unless already staged. The path's basename is the batch ID."""
    if not is_complete(df.sparkSession, staging_path):
        writer = overwrite_writer(
            df.withColumn(BATCH_COLUMN, F.lit(staging_path.rpartition("/")[2]))
        )
        writer = writer.option("maxRecordsPerFile", file_rows or 0)
        writer.partitionBy(*partition_by, BATCH_COLUMN).parquet(staging_path)


def append_exactly_once(
    df: DataFrame,
    folder: str,
    staging_path: str,
    partition_by: Sequence[str] = (),
    file_rows: int | None = None,
) -> None:
    """Idempotently append a batch to a Parquet directory.

    The batch is written to `staging_path`, then moved into `folder` as one subdirectory per
    partition. A retry after a crash moves only what is still staged. Spark's streaming file sink
    is also exactly-once, but its metadata log hides files added by other writers.
    """
    spark = df.sparkSession
    stage_batch(df, staging_path, partition_by, file_rows)
    make_folder(spark, folder)
    depth = len(partition_by)
    for batch_path in matching(spark, f"{staging_path}{'/*' * depth}/{BATCH_COLUMN}=*"):
        move(
            spark, batch_path, "/".join([folder, *batch_path.split("/")[-depth - 1 :]])
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
