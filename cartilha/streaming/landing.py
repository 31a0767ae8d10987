"""Decode broker messages into raw submissions and quarantine invalid messages.

A message is accepted if its payload is a single JSON object with an integer year. All other
fields are landed as received and validated in the silver layer.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.payloads import with_parsed_json
from cartilha.functions.text import read_integer
from cartilha.plans.bronze.ingest import (
    STREAMED,
    STREAMED_PUPILS,
    ensure_streamed_folder,
)
from cartilha.session import materialize
from cartilha.sources.lake import Lake, read_parquet
from cartilha.sources.schemas import RAW_SCHEMAS, SUBMISSION_COLUMNS
from cartilha.streaming.feeds import (
    DEFAULT_STREAM_CONFIG,
    Pacing,
    append_batches,
    read_raw_stream,
)
from cartilha.streaming.publish import MESSAGES_TABLE
from cartilha.streaming.state import deduplicate_stream_by_id

REJECTION_COLUMNS = ("id_mensagem", "reason", "uf", "ts_publicacao", "dados")


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each payload into columns and add a rejection `reason`, null for accepted messages.

    `ano` is the payload's year as an integer; the message attribute of the same name is dropped.
    """
    parsed_df = with_parsed_json(
        messages_df.drop("ano"), "dados", SUBMISSION_COLUMNS, "payload"
    )
    flattened_df = parsed_df.select("*", "payload.*")
    reason = F.when(F.isnull("payload"), "not_an_object").when(
        F.isnull("ano"), "bad_year"
    )
    validated_df = flattened_df.withColumn("ano", read_integer("ano")).withColumn(
        "reason", reason
    )
    return validated_df.select(*REJECTION_COLUMNS, *SUBMISSION_COLUMNS)


def get_accepted_submissions(
    messages_df: DataFrame, *message_columns: str
) -> DataFrame:
    """Select `message_columns` followed by the submission columns from accepted messages."""
    return (
        decode_messages(messages_df)
        .filter("reason IS NULL")
        .select(*message_columns, *SUBMISSION_COLUMNS)
    )


def land_submissions(lake: Lake, pacing: Pacing) -> DataFrame:
    """Land unprocessed deliveries, partitioned by year, and return all landed submissions."""
    ensure_streamed_folder(lake)
    submissions_df = get_accepted_submissions(
        read_raw_stream(lake, MESSAGES_TABLE, pacing)
    )
    return append_batches(lake, STREAMED, submissions_df, pacing, partition_by=["ano"])


def read_landed_submissions(lake: Lake) -> DataFrame:
    """Read the landing directory. The result is empty if nothing has been landed yet."""
    return read_parquet(
        lake.spark, ensure_streamed_folder(lake), RAW_SCHEMAS[STREAMED_PUPILS.name]
    )


def _count_landed_rows_by_year(lake: Lake) -> DataFrame:
    by_year = read_landed_submissions(lake).groupBy("ano")
    return materialize(by_year.agg(F.count("*").alias("landed_rows")))


def stream_land_submissions(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    pacing: Pacing = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Land submission messages as raw Parquet, partitioned by year and separate from batch pupils.

    Broker redeliveries are retained. Restarting the job neither loses nor duplicates rows.
    """
    return land_submissions(Lake(spark, raw_dir, lake_dir), pacing)


def stream_landing_report(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    pacing: Pacing = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Resume the landing job and report total and newly added row counts per year."""
    lake = Lake(spark, raw_dir, lake_dir)
    previous_counts_df = _count_landed_rows_by_year(lake).withColumnRenamed(
        "landed_rows", "earlier_rows"
    )
    land_submissions(lake, pacing)
    counts_df = _count_landed_rows_by_year(lake).join(previous_counts_df, "ano", "left")
    added_rows = F.col("landed_rows") - F.zeroifnull("earlier_rows")
    return counts_df.select("ano", "landed_rows", added_rows.alias("added_rows"))


def stream_rejected_messages(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    pacing: Pacing = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Quarantine invalid messages with their original payload and rejection reason."""
    lake = Lake(spark, raw_dir, lake_dir)
    rejected_df = decode_messages(read_raw_stream(lake, MESSAGES_TABLE, pacing)).filter(
        "reason IS NOT NULL"
    )

    def sum_deliveries(df: DataFrame) -> DataFrame:
        return df.groupBy(*REJECTION_COLUMNS).agg(
            F.sum("deliveries").alias("deliveries")
        )

    stream_df = rejected_df.selectExpr(*REJECTION_COLUMNS, "1L AS deliveries")
    return sum_deliveries(
        append_batches(
            lake,
            ("quarantine", MESSAGES_TABLE),
            stream_df,
            pacing,
            summarise=sum_deliveries,
        )
    )


def stream_drop_redeliveries(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    pacing: Pacing = DEFAULT_STREAM_CONFIG
) -> DataFrame:
    """Decode and write each accepted message once, dropping redeliveries regardless of lateness."""
    lake = Lake(spark, raw_dir, lake_dir)
    messages_df = deduplicate_stream_by_id(
        read_raw_stream(lake, MESSAGES_TABLE, pacing), "id_mensagem"
    )
    submissions_df = get_accepted_submissions(
        messages_df, "id_mensagem", "ts_publicacao"
    )
    return append_batches(
        lake, ("live", "submissoes"), submissions_df, pacing, partition_by=["ano"]
    )
