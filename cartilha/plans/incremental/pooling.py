"""Build silver tables of streamed pupils, both standalone and merged with the batch data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.ranking import deduplicate_with_aggregates
from cartilha.operators.reshape import union_with_label
from cartilha.plans.silver.pupils import (
    PUPIL_KEY,
    PUPILS,
    SCORE_COLUMN,
    TIE_BREAKERS,
    cast_score,
    cast_pupils,
)
from cartilha.sources.lake import Lake, Table

# The final tie-breaker is origin ascending, so a batch row is preferred to its streamed duplicate.
BATCH, STREAM = "batch", "stream"


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Clean and deduplicate submissions, keeping `ts_submissao` and counting all `deliveries`."""
    delivery_count = F.count("*").alias("deliveries")
    tie_breakers = [*TIE_BREAKERS, "ts_submissao"]
    deduped_df = deduplicate_with_aggregates(
        cast_score(submissions), PUPIL_KEY, SCORE_COLUMN, tie_breakers, [delivery_count]
    )
    return cast_pupils(deduped_df, ["ts_submissao", "deliveries"])


def pooled(batch: DataFrame, submissions: DataFrame) -> DataFrame:
    """Union the raw batch and stream rows, labelling each with its `origin`."""
    return union_with_label(
        {BATCH: batch, STREAM: submissions.drop("ts_submissao")}, "origin"
    )


def best_of_both(batch: DataFrame, submissions: DataFrame) -> DataFrame:
    """Clean and deduplicate pupils across sources, with `origin` and per-source presence flags."""
    source_flags = [
        F.bool_or(F.col("origin") == source).alias(f"in_{source}")
        for source in (BATCH, STREAM)
    ]
    combined_df = cast_score(pooled(batch, submissions))
    deduped_df = deduplicate_with_aggregates(
        combined_df, PUPIL_KEY, SCORE_COLUMN, [*TIE_BREAKERS, "origin"], source_flags
    )
    return cast_pupils(deduped_df, ["origin", "in_batch", "in_stream"])


CLEANED_SUBMISSIONS = Table(
    "silver",
    "alunos_streaming_tratados",
    f"{PUPILS.schema}, ts_submissao string, deliveries bigint",
    lambda lake: deduplicate_submissions(lake.raw("alunos_streaming")),
    partition_by=("ano",),
)

COMBINED_PUPILS = Table(
    "silver",
    "alunos_combinados",
    f"{PUPILS.schema}, origin string, in_batch boolean, in_stream boolean",
    lambda lake: best_of_both(lake.raw("alunos"), lake.raw("alunos_streaming")),
    partition_by=("ano",),
)


def dedup_streamed_pupils(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the highest-scoring submission per pupil and year, leaving the raw data unchanged."""
    return Lake(spark, raw_dir, lake_dir).rebuild(CLEANED_SUBMISSIONS)


def merge_batch_and_stream(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge batch and stream data and write one row per pupil and year with its origin."""
    return Lake(spark, raw_dir, lake_dir).rebuild(COMBINED_PUPILS)
