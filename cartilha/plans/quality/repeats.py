"""Audits of rows removed by deduplication: redelivered submissions and duplicate pupil records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.rates import LITERACY_CUTOFF
from cartilha.operators.joins import skew_join_dimension
from cartilha.operators.profile import count_row_copies
from cartilha.plans.silver.directory import DIRECTORY, with_state
from cartilha.plans.silver.pupils import PUPIL_KEY, SCORE_COLUMN, cast_score
from cartilha.sources.lake import Lake


def count_redeliveries(submissions: DataFrame, directory: DataFrame) -> DataFrame:
    """Count ingested rows, distinct events and distinct pupils per year and state."""
    events = count_row_copies(submissions).select(
        "ano", "id_municipio", "id_aluno", "copies"
    )
    per_state = with_state(events, directory, census=submissions).groupBy(
        "ano", "sigla_uf"
    )
    return per_state.agg(
        F.sum("copies").alias("landed_rows"),
        F.count("*").alias("events"),
        F.count_distinct("id_aluno").alias("pupils"),
        F.count_if(F.col("copies") > 1).alias("redelivered_events"),
        F.max("copies").alias("most_copies"),
        (F.sum("copies") / F.count("*")).alias("inflation"),
    )


def find_duplicate_pupils(raw_df: DataFrame) -> DataFrame:
    """Return one row per duplicated pupil and year, summarizing how its raw records differ.

    Duplicates are rare, so finding their keys first keeps most rows out of the distinct counts.
    """
    duplicate_keys = raw_df.groupBy(*PUPIL_KEY).count().filter("count > 1")
    duplicates = skew_join_dimension(
        raw_df, duplicate_keys, PUPIL_KEY, "inner", match_nulls=True, counted_in="count"
    )
    versions = cast_score(count_row_copies(duplicates.drop("count")))
    spans_cutoff = (F.max(SCORE_COLUMN) >= LITERACY_CUTOFF) & (
        F.min(SCORE_COLUMN) < LITERACY_CUTOFF
    )
    return versions.groupBy("ano", "id_aluno").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.max(SCORE_COLUMN).alias("kept_score"),
        F.min(SCORE_COLUMN).alias("lowest_score"),
        F.count_distinct("id_escola").alias("schools"),
        F.count_distinct("id_municipio").alias("municipalities"),
        spans_cutoff.eqNullSafe(True).alias("outcome_conflict"),
    )


def redelivery_report(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Measure how much at-least-once delivery inflated ingested row counts, per year and state."""
    lake = Lake(spark, raw_dir, lake_dir)
    return count_redeliveries(lake.raw("alunos_streaming"), lake.get(DIRECTORY))


def repeated_pupil_audit(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """List pupils with duplicate records and whether those conflict on outcome or location."""
    return find_duplicate_pupils(Lake(spark, raw_dir, lake_dir).raw("alunos"))
