"""Publish pupil rows as submission messages.

Messages are appended to `LAKE/bronze/mensagens_alunos` in the broker's delivery format, so the
landing job can consume them by using `LAKE/bronze` as its raw directory.
"""

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.payloads import encode_json_object
from cartilha.plans.bronze.ingest import BRONZE
from cartilha.plans.silver.directory import DIRECTORY, with_state
from cartilha.sources import files
from cartilha.sources.lake import Lake
from cartilha.sources.schemas import PUPIL_COLUMNS, RAW_SCHEMAS

MESSAGES_TABLE = "mensagens_alunos"
MAX_EVENTS_PER_FILE = 1_000_000


def build_events(
    pupils_df: DataFrame, directory_df: DataFrame, submitted: Column
) -> DataFrame:
    """Build an event (attributes and JSON payload) for each raw pupil row with a year and state."""
    enriched_df = with_state(pupils_df, directory_df).dropna(subset=["ano", "sigla_uf"])
    return enriched_df.select(
        F.col("sigla_uf").alias("uf"),
        F.col("ano").cast("string"),
        "id_aluno",
        encode_json_object([*PUPIL_COLUMNS, submitted.alias("ts_submissao")]).alias(
            "dados"
        ),
    )


def publish_events(
    lake: Lake,
    events_df: DataFrame,
    batch_name: str,
    file_events: int = MAX_EVENTS_PER_FILE,
) -> DataFrame:
    """Append events to the topic with IDs greater than all previous ones and read them back.

    Publishing is atomic and idempotent per `batch_name`. Each file contains at most `file_events`
    events, which lets consumers limit their batches by event count. Only one publisher may write
    to a topic at a time.
    """
    spark = lake.spark
    topic_dir = lake.path(BRONZE, MESSAGES_TABLE)
    staging_dir, last_id_path = (
        lake.path("_progress", "publisher", part) for part in (batch_name, "last_id")
    )
    batch_dir = f"{topic_dir}/{files.BATCH_COLUMN}={batch_name}"

    def read_messages(path: str) -> DataFrame:
        reader = spark.read.schema(f"{RAW_SCHEMAS[MESSAGES_TABLE]}, id_aluno string")
        return reader.parquet(path, recursiveFileLookup=True)

    def get_max_id(path: str) -> int:
        return read_messages(path).agg(F.zeroifnull(F.max("id_mensagem"))).first()[0]

    files.make_folder(spark, topic_dir)
    last_id = int(files.read_text_file(spark, last_id_path) or get_max_id(topic_dir))
    messages_df = events_df.select(
        (F.monotonically_increasing_id() + last_id + 1).alias("id_mensagem"),
        F.localtimestamp().alias("ts_publicacao"),
        "*",
    )
    files.stage_batch(messages_df, staging_dir, file_rows=file_events)
    files.write_text_file(
        spark, last_id_path, str(max(last_id, get_max_id(staging_dir)))
    )
    files.append_exactly_once(messages_df, topic_dir, staging_dir)
    return read_messages(
        batch_dir if files.exists(spark, batch_dir) else staging_dir
    ).select(events_df.columns)


def publish_state_events(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    state: str = "AC",
    year: int = 2024,
    limit: int = 500,
    file_events: int = MAX_EVENTS_PER_FILE,
) -> DataFrame:
    """Publish up to `limit` pupil rows for one state and year, stamped with the current time."""
    lake = Lake(spark, raw_dir, lake_dir)
    pupils_df = lake.raw("alunos").filter(F.col("ano") == year)
    municipalities_df = lake.get(DIRECTORY).filter(F.col("sigla_uf") == state)
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")
    events_df = build_events(pupils_df, municipalities_df, now).limit(limit)
    return publish_events(
        lake, events_df, f"sample-{uuid.uuid4().hex}", file_events
    ).drop("id_aluno")


def replay_pupils_as_events(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    submitted: str = "2025-12-01T08:00:00",
    file_events: int = MAX_EVENTS_PER_FILE,
) -> DataFrame:
    """Backfill the stream by publishing the full pupil history with one submission timestamp.

    Rerunning with the same timestamp publishes nothing new and returns the same events.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    events_df = build_events(lake.raw("alunos"), lake.get(DIRECTORY), F.lit(submitted))
    return publish_events(
        lake, events_df, re.sub(r"\W", "-", f"replay-{submitted}"), file_events
    )
