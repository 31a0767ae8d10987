"""Read raw directories as streams and run streaming queries until all input is processed."""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartilha.session import default_settings, is_local
from cartilha.sources import files
from cartilha.sources.lake import Lake
from cartilha.sources.raw import READ_OPTIONS, cast_to_raw_schema

log = logging.getLogger(__name__)

_POLL_SECONDS = 0.25

# A query copies the session config on startup, so queries on one session must start one at a time.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pacing:
    """Micro-batch size limits and stop condition for a streaming query.

    A micro-batch reads at most `batch_files` whole input files or, if that is unset, up to
    `batch_bytes` of them. Output files contain at most `file_events` rows, regardless of input file
    size. If `idle_timeout` is set, the query waits that many seconds for new input; otherwise it
    stops after processing the input available at startup.
    """

    batch_files: int | None = None
    batch_bytes: int = 64 * 2**30
    file_events: int = 1_000_000
    idle_timeout: float = 0.0

    def __post_init__(self) -> None:
        if self.file_events < 1:
            raise ValueError("a file holds at least one event")


DEFAULT_STREAM_CONFIG = Pacing()


def read_raw_stream(lake: Lake, table_name: str, pacing: Pacing) -> DataFrame:
    """Read a raw table as a rate-limited stream using its declared schema."""
    path = lake.sources.path(table_name)
    if files.is_file(lake.spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    # Spark appends the discovered year and batch partition columns. Unless they are declared last,
    # a stream started before the first partition exists would read misaligned columns.
    ordered_fields = sorted(
        lake.sources.stored_schema(table_name), key=lambda field: field.name == "ano"
    )
    reader = lake.spark.readStream.schema(
        StructType(ordered_fields).add(files.BATCH_COLUMN, "string")
    )
    if pacing.batch_files:
        reader = reader.option("maxFilesPerTrigger", pacing.batch_files)
    else:
        reader = reader.option("maxBytesPerTrigger", pacing.batch_bytes)
    # The default maxFileAge would skip late files more than a week older than the newest one.
    reader = reader.options(maxFileAge="36500d", **READ_OPTIONS.get(table_name, {}))
    return cast_to_raw_schema(reader.parquet(path), table_name)


def for_each_batch(
    lake: Lake,
    checkpoint_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    pacing: Pacing,
) -> None:
    """Call `write_batch` with each micro-batch of new or updated rows and its ID until input ends.

    Progress is checkpointed under `checkpoint_name` only after `write_batch` returns. A restart may
    replay the last batch with the same rows and ID, so `write_batch` must be idempotent.
    """

    def write_and_log(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        log.info("stored batch %d of %s", batch_id, checkpoint_name)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option(
            "checkpointLocation", lake.path("_progress", checkpoint_name, "checkpoint")
        )
        .foreachBatch(write_and_log)
    )
    if pacing.idle_timeout:
        writer = writer.trigger(processingTime=f"{_POLL_SECONDS} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with _QUERY_START_LOCK, default_settings(lake.spark, _stream_settings(lake.spark)):
        query = writer.start()
    try:
        if pacing.idle_timeout:
            _await_idle(query, pacing.idle_timeout)
        else:
            query.awaitTermination()
    finally:
        query.stop()


def append_batches(
    lake: Lake,
    path_parts: Sequence[str],
    stream_df: DataFrame,
    pacing: Pacing,
    *,
    partition_by: Sequence[str] = (),
    summarise: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    schema: str | None = None,
) -> DataFrame:
    """Append each micro-batch, or its summary, to a lake directory exactly once and read it back.

    `schema` is required if `summarise` cannot be planned on a streaming DataFrame.
    """
    output_dir = lake.path(*path_parts)
    checkpoint_name = "/".join(path_parts)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = lake.path("_progress", checkpoint_name, "staged", str(batch_id))
        if files.is_complete(lake.spark, staging_dir):
            # A replayed batch is not rewritten, but it must still execute to commit its state.
            batch_df.write.format("noop").mode("append").save()
        files.append_exactly_once(
            summarise(batch_df),
            output_dir,
            staging_dir,
            partition_by,
            pacing.file_events,
        )
        lake.refresh_names(*path_parts)

    files.make_folder(lake.spark, output_dir)
    for_each_batch(lake, checkpoint_name, stream_df, write_batch, pacing)
    output_schema = (
        StructType.fromDDL(schema) if schema else summarise(stream_df).schema
    )
    return (
        lake.spark.read.schema(output_schema)
        .parquet(output_dir)
        .select(*output_schema.names)
    )


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return default settings for streams, which retain state for the whole collection period.

    RocksDB keeps that state off-heap and checkpoints only each batch's changes.
    """
    prefix = "spark.sql.streaming"
    package = "org.apache.spark.sql.execution.streaming"
    settings = {
        f"{prefix}.stateStore.providerClass": f"{package}.state.RocksDBStateStoreProvider",
        f"{prefix}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # In local mode, the default 200 state stores and Spark's checkpoint file renames cost more
        # than processing the data.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        settings[f"{prefix}.checkpointFileManagerClass"] = (
            f"{package}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    return settings


def _await_idle(query: StreamingQuery, timeout: float) -> None:
    """Block until the query terminates or receives no input for `timeout` seconds."""
    last_offsets = None
    last_active_at = time.monotonic()
    while not query.awaitTermination(_POLL_SECONDS):
        progress = query.lastProgress
        offsets = progress and [source.endOffset for source in progress.sources]
        if (
            progress is None
            or offsets != last_offsets
            or query.status["isDataAvailable"]
        ):
            last_offsets = offsets
            last_active_at = time.monotonic()
        elif time.monotonic() - last_active_at >= timeout:
            return
