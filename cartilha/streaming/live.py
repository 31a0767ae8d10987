"""Provisional results, updated incrementally with each micro-batch of submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.joins import null_safe_join
from cartilha.plans.incremental.indicator import apply_pupil_changes
from cartilha.plans.incremental.upsert import (
    select_previous_values,
    open_pupil_change_log,
)
from cartilha.plans.silver.indicator import INDICATOR, INDICATOR_KEY
from cartilha.plans.silver.pupils import (
    PUPIL_KEY,
    SCORE_COLUMN,
    TIE_BREAKERS,
    cast_score,
    cast_pupils,
)
from cartilha.plans.silver.targets import MUNICIPAL_TARGETS, get_effective_targets
from cartilha.session import cached, materialize
from cartilha.sources.changelog import CHANGE_TYPE, UPDATED, ChangeLog
from cartilha.sources.lake import Lake
from cartilha.streaming.feeds import (
    DEFAULT_STREAM_CONFIG,
    Pacing,
    for_each_batch,
    read_raw_stream,
)
from cartilha.streaming.state import track_best_per_key

LIVE_INDICATOR_SCHEMA = (
    f"{INDICATOR.schema}, meta_alfabetizacao double, below_target boolean"
)


def stream_pupil_changes(submissions_df: DataFrame) -> DataFrame:
    """Emit a cleaned record whenever a pupil first appears or receives a higher-ranked row."""
    best_rows_df = track_best_per_key(
        cast_score(submissions_df), PUPIL_KEY, SCORE_COLUMN, TIE_BREAKERS
    )
    return cast_pupils(best_rows_df, [CHANGE_TYPE])


def with_previous_values(
    changes_df: DataFrame, pupil_log: ChangeLog, version: int
) -> DataFrame:
    """Attach the previous values to each update. Inserts require no lookup."""
    updates_df = changes_df.filter(F.col(CHANGE_TYPE) == UPDATED)
    if updates_df.isEmpty():
        return changes_df
    previous_df = select_previous_values(pupil_log.matching(updates_df, before=version))
    return null_safe_join(changes_df, previous_df, PUPIL_KEY, "left")


def flag_below_target(indicator_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Join indicator rows to the effective target for their year and flag those below it."""
    yearly_targets_df = targets_df.selectExpr(
        "ano_meta AS ano", "id_municipio", "rede", "meta_alfabetizacao"
    )
    is_below_target = F.col("indicador_alfabetizacao") < F.col("meta_alfabetizacao")
    return indicator_df.join(yearly_targets_df, list(INDICATOR_KEY), "left").withColumn(
        "below_target", is_below_target
    )


def stream_best_row_per_pupil(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    pacing: Pacing = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Upsert each pupil's best submission. Each micro-batch writes only new or improved rows."""
    lake = Lake(spark, raw_dir, lake_dir)
    pupil_log = open_pupil_change_log(lake, "live", "alunos")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pupil_log.commit(batch_id, batch_df)

    changes_df = stream_pupil_changes(read_raw_stream(lake, "alunos_streaming", pacing))
    for_each_batch(lake, "live/alunos", changes_df, write_batch, pacing)
    return pupil_log.read()


def stream_live_indicator(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    pacing: Pacing = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Incrementally update each municipality's provisional indicator and flag those below target.

    A pupil update retracts the previous row's contribution, even from a different municipality.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    pupil_log = open_pupil_change_log(
        lake, "_progress", "live/indicador", "counted_pupils"
    )
    indicator_dir = lake.path("live", "indicador")
    indicator_log = ChangeLog(
        spark, indicator_dir, LIVE_INDICATOR_SCHEMA, INDICATOR_KEY
    )
    targets_df = materialize(
        get_effective_targets(lake.get(MUNICIPAL_TARGETS), "id_municipio")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            pupil_log.commit(
                batch_id, with_previous_values(cached_df, pupil_log, batch_id)
            )
        apply_pupil_changes(
            indicator_log,
            pupil_log,
            batch_id,
            annotate=lambda df: flag_below_target(df, targets_df),
        )

    changes_df = stream_pupil_changes(read_raw_stream(lake, "alunos_streaming", pacing))
    for_each_batch(lake, "live/indicador", changes_df, write_batch, pacing)
    return indicator_log.read().drop("peso_total", "peso_alfabetizados")
