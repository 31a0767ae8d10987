"""Sessionize each school's submissions using an inactivity gap.

A late row may extend a session or merge two of any age, and distinct pupil counts are exact.
Spark's streaming session window would require a watermark for the former and a set of pupils per
session for the latter. Instead, each micro-batch is pre-aggregated into fixed time slots as long
as the gap. A session break cannot fit inside a slot, so sessions can always be rebuilt from slots.
Sessions are persisted, and each micro-batch recomputes them only for the schools it contains.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.functions.clock import local_epoch_seconds, seconds_between
from cartilha.functions.text import read_time
from cartilha.operators.joins import key_bucket, prune_partitions
from cartilha.session import cached
from cartilha.sources import files
from cartilha.sources.changelog import CHANGE_TYPE, UPDATED, ChangeLog
from cartilha.sources.lake import Lake
from cartilha.streaming.feeds import (
    DEFAULT_STREAM_CONFIG,
    Pacing,
    for_each_batch,
    read_raw_stream,
)

SESSION_SCHEMA = """
    id_escola string, session_start timestamp_ntz, session_end timestamp_ntz, deliveries bigint,
    pupils bigint
"""

_SESSION_AGGREGATES = (
    "min(session_start) AS session_start",
    "max(session_end) AS session_end",
    "sum(deliveries) AS deliveries",
)


def aggregate_by_time_slot(submissions_df: DataFrame, idle_seconds: int) -> DataFrame:
    """Compute the first and last timestamp and the delivery count per school, pupil and `slot`."""
    timestamped_df = submissions_df.withColumn("time", read_time("ts_submissao"))
    slot = F.floor(local_epoch_seconds(F.col("time")) / idle_seconds).alias("slot")
    by_pupil_and_slot = timestamped_df.dropna(subset=["id_escola", "time"]).groupBy(
        "id_escola", "id_aluno", slot
    )
    return by_pupil_and_slot.agg(
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        F.count("*").alias("deliveries"),
    )


def sessionize(slots_df: DataFrame, idle_seconds: int) -> DataFrame:
    """Merge `aggregate_by_time_slot` rows from any number of batches into one row per session.

    A pupil is new to a session if their previous slot precedes its first slot. Rows are therefore
    counted per (slot, previous slot) pair, so each school's window partition contains only those
    pairs, regardless of how many pupils it submitted.
    """
    pupil_window = Window.partitionBy("id_escola", "id_aluno").orderBy("slot")
    slot_pairs_df = (
        slots_df.withColumn("previous_slot", F.lag("slot").over(pupil_window))
        .groupBy("id_escola", "slot", "previous_slot")
        .agg(*map(F.expr, _SESSION_AGGREGATES), F.count("id_aluno").alias("visits"))
    )
    school_window = Window.partitionBy("id_escola").orderBy("session_start")
    previous_end = F.max("session_end").over(
        school_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        seconds_between(previous_end, F.col("session_start")) <= idle_seconds
    )
    by_session = (
        slot_pairs_df.withColumn(
            "opening_slot", F.when(~is_same_session.eqNullSafe(True), F.col("slot"))
        )
        .withColumn("first_slot", F.max("opening_slot").over(school_window))
        .groupBy("id_escola", "first_slot")
    )
    pupil_count = F.expr("sum(if(previous_slot >= first_slot, 0, visits)) AS pupils")
    return by_session.agg(*map(F.expr, _SESSION_AGGREGATES), pupil_count).drop(
        "first_slot"
    )


def stream_school_sessions(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    idle_seconds: int = 1800,
    pacing: Pacing = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Group each school's submissions into sessions split by gaps longer than `idle_seconds`."""
    if idle_seconds < 1:
        raise ValueError("a pause lasts at least one second")
    lake = Lake(spark, raw_dir, lake_dir)
    table_name = f"live/sessoes_{idle_seconds}s"
    session_log = ChangeLog(spark, lake.path(table_name), SESSION_SCHEMA, ["id_escola"])
    history_dir = lake.path("_progress", table_name, "visits")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucketed_df = aggregate_by_time_slot(batch_df, idle_seconds).withColumn(
            "bucket", key_bucket("id_escola")
        )
        with cached(bucketed_df) as slots_df:
            staging_dir = lake.path("_progress", table_name, "staged", str(batch_id))
            files.append_exactly_once(
                slots_df.hint("rebalance", "bucket"),
                history_dir,
                staging_dir,
                ["bucket"],
            )
            history_df = slots_df.sparkSession.read.schema(slots_df.schema).parquet(
                history_dir
            )
            schools_df = slots_df.select("id_escola").distinct()
            affected_slots_df = prune_partitions(history_df, slots_df, "bucket").join(
                schools_df, "id_escola", "semi"
            )
            updates_df = sessionize(affected_slots_df, idle_seconds).withColumn(
                CHANGE_TYPE, F.lit(UPDATED)
            )
            session_log.commit(batch_id, updates_df)

    submissions_df = read_raw_stream(lake, "alunos_streaming", pacing)
    stream_df = submissions_df.select("id_escola", "id_aluno", "ts_submissao")
    for_each_batch(lake, table_name, stream_df, write_batch, pacing)
    return session_log.read()
