"""Collect task metrics for the Spark jobs triggered by an action."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """Row totals across all stages, and the highest peak execution memory of any write stage."""

    shuffled_rows: int
    written_rows: int
    writing_memory: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run `action` and return its stage metrics, excluding jobs from concurrent tests."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty(60_000)
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark may already have evicted skipped stages from the status store.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
    return StageMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
        max(stage.peakExecutionMemory() for stage in stages if stage.outputRecords()),
    )
