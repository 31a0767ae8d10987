"""Incrementally update the stored indicator from each version of the pupil change log."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.rates import SUM_COLUMNS, rollup_sum_aggs, rate
from cartilha.operators.joins import null_safe_join, prefilter_by_keys, prune_partitions
from cartilha.operators.reshape import union_with_label, union_by_name
from cartilha.plans.incremental.upsert import (
    CONTRIBUTION_SCHEMA,
    apply_submissions,
    get_current_pupils,
)
from cartilha.plans.silver.indicator import (
    INDICATOR,
    INDICATOR_KEY,
    compute_municipal_indicator,
)
from cartilha.plans.silver.pupils import PUPILS
from cartilha.session import cached
from cartilha.sources.changelog import (
    CHANGE_TYPE,
    DELETED,
    INSERTED,
    UPDATED,
    ChangeLog,
)
from cartilha.sources.lake import Lake

# Recompute a sum once it falls to this fraction of the cumulative absolute weight applied to it
# (`turnover`). Above this threshold, its relative error stays near 1e-12.
_RECOMPUTE_THRESHOLD = 1e-4


def apply_pupil_changes(
    indicator: ChangeLog,
    pupils: ChangeLog,
    version: int,
    annotate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Update the groups affected by a pupil version and commit them under the same version number.

    New rows are added to each group's stored sums and the `previous` values of updated rows are
    subtracted, so unchanged pupils are not read. A group is fully recomputed only when nearly all
    of its weight cancels out, leaving mostly rounding error. `annotate` adds any extra columns
    that the indicator table stores.
    """
    indicator_log = replace(indicator, schema=f"{indicator.schema}, turnover double")
    changes = pupils.changes(version, f"previous struct<{CONTRIBUTION_SCHEMA}>")
    previous_df = changes.filter("previous IS NOT NULL").select("ano", "previous.*")
    deltas = union_by_name([_signed_sums(changes, 1), _signed_sums(previous_df, -1)])
    with cached(deltas) as deltas:
        existing_df = prefilter_by_keys(
            indicator_log.read(before=version), deltas.select(*INDICATOR_KEY)
        )
        with cached(
            _merge_deltas(
                union_with_label({"stored": existing_df, "moved": deltas}, "part")
            )
        ) as groups:
            imprecise_groups = groups.filter("is_doubtful").select(
                *INDICATOR_KEY, CHANGE_TYPE
            )
            updates = groups.filter("NOT is_doubtful").drop("is_doubtful")
            if not imprecise_groups.isEmpty():
                updates = union_by_name(
                    [
                        updates,
                        _recompute_sums(
                            imprecise_groups, pupils.read(before=version + 1)
                        ),
                    ]
                )
            indicator_log.commit(
                version, annotate(updates.withColumn("indicador_alfabetizacao", rate()))
            )


def _signed_sums(pupils: DataFrame, sign: int) -> DataFrame:
    valid_weight = F.when(F.col("registro_valido"), F.abs("peso_aluno"))
    sums = compute_municipal_indicator(pupils, F.sum(valid_weight).alias("turnover"))
    return sums.select(
        *INDICATOR_KEY, *((sign * F.col(c)).alias(c) for c in SUM_COLUMNS), "turnover"
    )


def _merge_deltas(sums_and_deltas: DataFrame) -> DataFrame:
    """Return the updated sums for each group with a delta, flagging possible precision loss."""

    def has_part(part: str) -> Column:
        return F.bool_or(F.col("part") == part)

    is_empty = F.sum("qtd_alunos") == 0
    change_type = (
        F.when(is_empty, DELETED).when(has_part("stored"), UPDATED).otherwise(INSERTED)
    )
    cumulative_weight = F.sum(
        F.zeroifnull("turnover") + F.greatest(*map(F.abs, SUM_COLUMNS[1:]), F.lit(0.0))
    )
    is_precise = (
        F.abs(F.sum("peso_total")) > _RECOMPUTE_THRESHOLD * cumulative_weight
    ).eqNullSafe(True)
    groups = sums_and_deltas.groupBy(*INDICATOR_KEY).agg(
        *rollup_sum_aggs(),
        cumulative_weight.alias("turnover"),
        F.when(has_part("moved"), change_type).alias(CHANGE_TYPE),
        ((F.min("qtd_alunos") < 0) & ~is_empty & ~is_precise).alias("is_doubtful"),
    )
    return groups.dropna(subset=CHANGE_TYPE)


def _recompute_sums(groups: DataFrame, pupils: DataFrame) -> DataFrame:
    group_pupils = prefilter_by_keys(
        prune_partitions(pupils, groups, "ano"), groups.select(*INDICATOR_KEY)
    )
    return null_safe_join(_signed_sums(group_pupils, 1), groups, INDICATOR_KEY, "inner")


def diff_versions(indicator: ChangeLog, versions: range) -> DataFrame:
    """Return each changed group's pupil count and rate before and after the given versions."""
    changed_keys = union_by_name(map(indicator.changes, versions)).select(
        *INDICATOR_KEY
    )
    diff_df = changed_keys.distinct()
    for suffix, version in (("before", versions.start), ("after", versions.stop)):
        snapshot = prefilter_by_keys(
            indicator.read(before=version), changed_keys
        ).selectExpr(
            *INDICATOR_KEY,
            f"qtd_alunos AS pupils_{suffix}",
            f"indicador_alfabetizacao AS rate_{suffix}",
        )
        diff_df = null_safe_join(diff_df, snapshot, INDICATOR_KEY, "left")
    count_cols = ["pupils_before", "pupils_after"]
    return diff_df.fillna(0, count_cols).select(
        *INDICATOR_KEY, *count_cols, "rate_before", "rate_after"
    )


def get_current_indicator(lake: Lake, pupils: ChangeLog) -> ChangeLog:
    """Return the indicator change log, initialising it from the first pupil version if needed."""
    path = lake.path("silver", "indicador_atual", lake.release(PUPILS, "alunos"))
    indicator = ChangeLog(lake.spark, path, INDICATOR.schema, INDICATOR_KEY)
    if indicator.latest() is None:
        indicator.start_with(compute_municipal_indicator(pupils.read(before=1)))
    return indicator


def refresh_indicator_incrementally(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the submissions and update only the affected indicator groups.

    Also processes pupil versions not yet applied to the indicator, such as those left by an
    interrupted run. Returns the before and after values of each affected group.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    pupils = get_current_pupils(lake)
    indicator = get_current_indicator(lake, pupils)
    latest_version = apply_submissions(pupils, lake.raw("alunos_streaming"))
    pending_versions = range(indicator.latest() + 1, latest_version + 1)
    for version in pending_versions:
        apply_pupil_changes(indicator, pupils, version)
    return diff_versions(indicator, pending_versions)
