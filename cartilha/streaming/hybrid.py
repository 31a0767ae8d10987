"""Hybrid pipeline that combines pending messages and batch pupils into one municipal indicator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.plans.bronze.ingest import sync_external_submissions
from cartilha.plans.incremental.pooling import STREAM, pooled
from cartilha.plans.silver.indicator import INDICATOR, compute_municipal_indicator
from cartilha.plans.silver.pupils import clean_pupils
from cartilha.sources.lake import Lake, Table
from cartilha.streaming.feeds import DEFAULT_STREAM_CONFIG, Pacing
from cartilha.streaming.landing import land_submissions, read_landed_submissions


def compute_combined_indicator(
    batch_pupils_df: DataFrame, submissions_df: DataFrame
) -> DataFrame:
    """Compute the indicator over both sources and count pupils whose retained row was streamed."""
    pupils_df = clean_pupils(
        pooled(batch_pupils_df, submissions_df), last_tie_breakers=["origin"]
    )
    streamed_count = F.count_if(F.col("origin") == STREAM)
    return compute_municipal_indicator(
        pupils_df, streamed_count.alias("streamed_pupils")
    )


COMBINED_INDICATOR = Table(
    "silver",
    "indicador_combinado",
    f"{INDICATOR.schema}, streamed_pupils bigint",
    lambda lake: compute_combined_indicator(
        lake.raw("alunos"), read_landed_submissions(lake)
    ),
)


def hybrid_indicator_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    pacing: Pacing = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Land pending messages, then rebuild the combined indicator, counting each pupil once."""
    lake = Lake(spark, raw_dir, lake_dir)
    sync_external_submissions(lake)
    land_submissions(lake, pacing)
    return lake.rebuild(COMBINED_INDICATOR)
