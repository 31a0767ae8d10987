"""Spark session utilities and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Defaults for sessions created by this package. Master, memory and partition counts are
# configured at submit time.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow one sketch per state and year without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this package's defaults, overridden by `settings`."""
    options = SESSION_SETTINGS | dict(settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartilha-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/cartilha-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss.

    Unlike a checkpoint, Parquet gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a Spark action on independent items in parallel, so small jobs don't idle the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def smaller_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily split file scans into several partitions per core, unless already configured.

    Spark targets one task per core but often creates a few more, leaving the other cores idle
    during the final wave.
    """
    min_partitions = 3 * spark.sparkContext.defaultParallelism
    return default_settings(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    )


@contextmanager
def in_own_session(rows: DataFrame, defaults: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield the DataFrame in an isolated copy of its session, using `defaults` for unset configs.

    Unlike `default_settings`, this does not affect jobs running in other threads.
    """
    spark = rows.sparkSession
    view_name = f"cartilha_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in (
        dict(defaults) | spark.conf.getAll
    ).items() - isolated_session.conf.getAll.items():
        # Application-level configs cannot be set on an individual session.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
