"""Full rebuild of the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.profile import summarise_tables
from cartilha.plans.silver.consolidated import CONSOLIDATED
from cartilha.plans.silver.directory import DIRECTORY
from cartilha.plans.silver.indicator import INDICATOR, YEARLY_QUALITY
from cartilha.plans.silver.published import MUNICIPAL_RESULTS, STATES
from cartilha.plans.silver.pupils import PUPILS
from cartilha.plans.silver.targets import (
    MUNICIPAL_TARGETS,
    NATIONAL_TARGETS,
    STATE_TARGETS,
)
from cartilha.session import run_concurrently
from cartilha.sources.lake import Lake

_TARGET_TABLES = (MUNICIPAL_TARGETS, STATE_TARGETS, NATIONAL_TARGETS)

# Each stage reads the output of earlier stages. Tables within a stage are built concurrently.
STAGES = (
    (PUPILS, MUNICIPAL_RESULTS, STATES, DIRECTORY, *_TARGET_TABLES),
    (INDICATOR, YEARLY_QUALITY),
    (CONSOLIDATED,),
)


def rebuild_silver(lake: Lake) -> dict[str, DataFrame]:
    """Rebuild all silver tables and return the stored data, keyed by table name."""
    dfs_by_name = {}
    for stage in STAGES:
        stage_dfs = run_concurrently(lake.spark, lake.rebuild, stage)
        dfs_by_name |= {
            table.name: df for table, df in zip(stage, stage_dfs, strict=True)
        }
    return dfs_by_name


def silver_full_build(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the ten silver tables in dependency order and report their sizes."""
    return summarise_tables(rebuild_silver(Lake(spark, raw_dir, lake_dir)))
