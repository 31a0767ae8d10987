"""Upsert submissions into the pupils table without rewriting unchanged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.joins import null_safe_join, prune_partitions
from cartilha.plans.silver.pupils import PUPIL_KEY, PUPILS, SCORE_COLUMN, clean_pupils
from cartilha.sources.changelog import CHANGE_TYPE, INSERTED, UPDATED, ChangeLog
from cartilha.sources.lake import Lake
from cartilha.sources.schemas import column_names

# Schema of an update's `previous` struct: the replaced row's contribution to the indicator.
CONTRIBUTION_SCHEMA = """
    id_municipio string, rede string, registro_valido boolean, alfabetizado_calculado boolean,
    peso_aluno double
"""


def open_pupil_change_log(lake: Lake, *path: str) -> ChangeLog:
    """Open a change log of cleaned pupils that supports row-level updates."""
    return ChangeLog(
        lake.spark, lake.path(*path), PUPILS.schema, PUPIL_KEY, PUPILS.partition_by
    )


def get_current_pupils(lake: Lake) -> ChangeLog:
    """Return the pupil change log that submissions are upserted into.

    A new log is initialised from the cleaned batch pupils for each batch release. The raw layer
    retains all submissions, so the next run replays them against the new release.
    """
    pupils = open_pupil_change_log(
        lake, "silver", "alunos_atuais", lake.release(PUPILS, "alunos")
    )
    if pupils.latest() is None:
        pupils.start_with(lake.get(PUPILS))
    return pupils


def select_previous_values(existing_df: DataFrame) -> DataFrame:
    """Select each pupil's key and pre-update values (`previous_score` and `previous`)."""
    previous = F.struct(*column_names(CONTRIBUTION_SCHEMA)).alias("previous")
    return existing_df.select(
        *PUPIL_KEY, F.col(SCORE_COLUMN).alias("previous_score"), previous
    )


def find_upserts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming pupils that are new or score strictly higher, with their previous values."""
    previous_df = select_previous_values(existing_df)
    is_new = F.col("previous").isNull()
    has_higher_score = F.coalesce(
        F.col(SCORE_COLUMN) > F.col("previous_score"), F.isnotnull(SCORE_COLUMN)
    )
    changes = null_safe_join(incoming_df, previous_df, PUPIL_KEY, "left").filter(
        is_new | has_higher_score
    )
    change_type = F.when(is_new, INSERTED).otherwise(UPDATED).alias(CHANGE_TYPE)
    return changes.select(
        *incoming_df.columns, change_type, "previous_score", "previous"
    )


def apply_submissions(pupils: ChangeLog, submissions: DataFrame) -> int:
    """Commit new and higher-scoring pupils as the next version and return the version number."""
    version = pupils.latest() + 1
    existing_df = prune_partitions(pupils.read(), submissions, "ano")
    pupils.commit(version, find_upserts(existing_df, clean_pupils(submissions)))
    return version


def upsert_streamed_pupils(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Insert new pupils, update those with a higher score, and return the changes.

    The upsert is atomic and idempotent: a failed run or a rerun leaves the data unchanged.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    pupils = get_current_pupils(lake)
    version = apply_submissions(pupils, lake.raw("alunos_streaming"))
    return pupils.changes(version, "previous_score double")
