"""Monitor hourly volume and message delay during the collection window.

Each micro-batch writes a small partial aggregate, and reports combine those aggregates, so
neither has to rescan earlier submissions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.clock import truncate_to_hour, seconds_between
from cartilha.functions.text import read_time
from cartilha.operators.reshape import union_by_name
from cartilha.plans.silver.directory import DIRECTORY, with_location_columns
from cartilha.plans.silver.pupils import cast_score, cast_pupils
from cartilha.sources.lake import Lake
from cartilha.streaming.feeds import (
    DEFAULT_STREAM_CONFIG,
    Pacing,
    append_batches,
    read_raw_stream,
)
from cartilha.streaming.landing import decode_messages
from cartilha.streaming.publish import MESSAGES_TABLE
from cartilha.streaming.state import deduplicate_stream

HOURLY_COUNTS = ("deliveries", "events", "valid_events", "diverging_events")
DELAY_COUNTS = ("messages", "untimed", "late", "early")

# A message that reaches the broker more than this many seconds after its submission is late.
LATE_THRESHOLD_SECONDS = 3600


def stream_hourly_increments(submissions_df: DataFrame) -> DataFrame:
    """Emit one row per delivery with a valid timestamp, plus one per previously unseen event."""
    submitted_at = read_time("ts_submissao")
    timestamped_df = submissions_df.filter(submitted_at.isNotNull())
    deliveries_df = timestamped_df.selectExpr(
        "ts_submissao", "id_municipio", "true AS deliveries"
    )
    events_df = cast_pupils(
        cast_score(deduplicate_stream(timestamped_df)), ["ts_submissao"]
    ).selectExpr(
        "ts_submissao",
        "id_municipio",
        "true AS events",
        "registro_valido AS valid_events",
        "alfabetizado_original != alfabetizado_calculado AS diverging_events",
    )
    increments_df = union_by_name([deliveries_df, events_df]).withColumn(
        "submitted", submitted_at
    )
    hour_start = truncate_to_hour(F.col("submitted")).alias("hour_start")
    return increments_df.select(hour_start, "id_municipio", *HOURLY_COUNTS)


def aggregate_hourly_counts(
    increments_df: DataFrame, directory_df: DataFrame
) -> DataFrame:
    """Aggregate the output of `stream_hourly_increments` by hour and state."""
    by_hour_and_municipality = increments_df.groupBy("hour_start", "id_municipio")
    counts = by_hour_and_municipality.agg(
        *(F.count_if(name).alias(name) for name in HOURLY_COUNTS)
    )
    return _sum_hourly_counts(with_location_columns(counts, directory_df, "sigla_uf"))


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    by_hour_and_state = counts.groupBy("hour_start", "sigla_uf")
    return by_hour_and_state.agg(*(F.sum(name).alias(name) for name in HOURLY_COUNTS))


def stream_delay_increments(messages_df: DataFrame) -> DataFrame:
    """Emit one row of delay metrics per previously unseen message, as input to `delay_totals`."""
    delay = seconds_between(read_time("ts_submissao"), F.col("ts_publicacao"))
    publish_date = F.col("ts_publicacao").cast("date")
    delays_df = decode_messages(messages_df).select(
        "id_mensagem", publish_date.alias("publish_date"), "uf", delay.alias("delay")
    )
    return deduplicate_stream(delays_df).selectExpr(
        "publish_date",
        "uf",
        "1 AS messages",
        "if(delay IS NULL, 1, 0) AS untimed",
        f"if(delay > {LATE_THRESHOLD_SECONDS}, 1, 0) AS late",
        "if(delay < 0, 1, 0) AS early",
        "delay AS longest_delay",
    )


def delay_totals(counts: DataFrame) -> DataFrame:
    """Aggregate `stream_delay_increments` rows or partial totals by publish date and `uf`."""
    return counts.groupBy("publish_date", "uf").agg(
        *(F.sum(name).alias(name) for name in DELAY_COUNTS),
        F.max("longest_delay").alias("longest_delay"),
    )


def stream_hourly_submissions(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    pacing: Pacing = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Count deliveries, events, valid events and literacy flag mismatches per state and hour."""
    lake = Lake(spark, raw_dir, lake_dir)
    directory_df = lake.ensure(DIRECTORY)
    partial_counts_df = append_batches(
        lake,
        ("live", "submissoes_por_hora"),
        stream_hourly_increments(read_raw_stream(lake, "alunos_streaming", pacing)),
        pacing,
        summarise=lambda increments_df: aggregate_hourly_counts(
            increments_df, directory_df
        ),
    )
    return _sum_hourly_counts(partial_counts_df)


def stream_arrival_delay(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    pacing: Pacing = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Count messages reaching the broker late, early or without a timestamp, by day and state."""
    lake = Lake(spark, raw_dir, lake_dir)
    increments_df = stream_delay_increments(
        read_raw_stream(lake, MESSAGES_TABLE, pacing)
    )
    partial_totals_df = append_batches(
        lake, ("live", "atrasos"), increments_df, pacing, summarise=delay_totals
    )
    return delay_totals(partial_totals_df)
