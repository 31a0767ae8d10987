"""The yearly refresh, from the sources through the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.reshape import union_by_name
from cartilha.plans.bronze.ingest import BRONZE, ingest_sources
from cartilha.plans.gold.attainment import ATTAINMENT
from cartilha.plans.gold.build import audit_gold, rebuild_gold
from cartilha.plans.silver.build import rebuild_silver
from cartilha.plans.silver.consolidated import CONSOLIDATED
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.plans.silver.pupils import PUPILS
from cartilha.sources.lake import Lake, Table
from cartilha.sources.registry import load_active_sources

GOLD_QUALITY_REPORT = Table(
    "reports",
    "gold_quality",
    "table_name string, metric string, amount bigint",
    audit_gold,
)


def reconcile_row_counts(lake: Lake) -> DataFrame:
    """Count rows per year at each pipeline step, from raw pupils to targets met."""
    flags = union_by_name(
        [
            lake.raw("alunos").selectExpr("ano", "true AS raw_rows"),
            lake.get(PUPILS).selectExpr(
                "ano", "true AS kept_pupils", "registro_valido AS valid_pupils"
            ),
            lake.get(INDICATOR).selectExpr("ano", "true AS indicator_rows"),
            lake.get(CONSOLIDATED).selectExpr("ano", "true AS consolidated_rows"),
            lake.get(ATTAINMENT).selectExpr(
                "ano", "true AS target_rows", "atingiu_meta AS targets_met"
            ),
        ]
    )
    return flags.groupBy("ano").agg(
        *(F.count_if(name).alias(name) for name in flags.columns[1:])
    )


def end_to_end_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    registry: str | None = None
) -> DataFrame:
    """Ingest the sources, rebuild silver and gold, run the audit and reconcile yearly row counts.

    Each stage reads only the output of earlier stages and overwrites its own, so an interrupted
    run is safe to retry. The audit is written to `reports/gold_quality`.
    """
    ingest_lake = Lake(spark, raw_dir, lake_dir)
    ingest_sources(ingest_lake, load_active_sources(registry).values())
    lake = Lake(spark, ingest_lake.path(BRONZE), ingest_lake.root)
    rebuild_silver(lake)
    rebuild_gold(lake)
    lake.rebuild(GOLD_QUALITY_REPORT)
    return reconcile_row_counts(lake)
