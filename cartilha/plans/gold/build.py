"""Build the gold layer and run its data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.profile import summarise_tables
from cartilha.operators.reshape import union_by_name
from cartilha.plans.gold.attainment import ATTAINMENT, STATE_SUMMARY
from cartilha.plans.gold.evolution import EARLIER, EVOLUTION, LATER
from cartilha.plans.silver.directory import DIRECTORY
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.plans.silver.targets import MUNICIPAL_TARGETS
from cartilha.session import run_concurrently
from cartilha.sources.lake import Lake

CLEANED_INPUTS = (INDICATOR, MUNICIPAL_TARGETS, DIRECTORY)
BUILD_ORDER = (ATTAINMENT, EVOLUTION, STATE_SUMMARY)

# Maps each audited table to (key columns, {column: null count metric name}).
AUDITS = {
    ATTAINMENT: (
        ("ano", "id_municipio"),
        {
            "indicador_alfabetizacao": "indicador_nulo",
            "meta_alfabetizacao": "meta_nula",
            "diferenca_meta": "diferenca_nula",
            "nome_municipio": "municipio_nulo",
        },
    ),
    EVOLUTION: (
        ("id_municipio",),
        {
            f"indicador_{EARLIER}": f"indicador_{EARLIER}_nulo",
            f"indicador_{LATER}": f"indicador_{LATER}_nulo",
            "variacao_pontos": "variacao_nula",
            "nome_municipio": "municipio_nulo",
        },
    ),
}


def rebuild_gold(lake: Lake) -> dict[str, DataFrame]:
    """Rebuild the gold tables sequentially. If one fails, later tables are left unchanged."""
    run_concurrently(lake.spark, lake.ensure, CLEANED_INPUTS)
    return {table.name: lake.rebuild(table) for table in BUILD_ORDER}


def audit_table(
    df: DataFrame, key: tuple[str, ...], null_metrics: dict[str, str]
) -> DataFrame:
    """Count rows, nulls and duplicate keys in one scan, returning (`metric`, `amount`) rows."""
    counts_by_key = df.groupBy(*key).agg(
        F.count("*").alias("total_registros"),
        *(
            F.expr(f"count_if({column} IS NULL) AS {name}")
            for column, name in null_metrics.items()
        ),
    )
    sum_cols = ["total_registros", *null_metrics.values()]
    totals = counts_by_key.selectExpr(
        "count_if(total_registros > 1) AS duplicados",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in sum_cols),
    )
    return totals.unpivot([], [*sum_cols, "duplicados"], "metric", "amount")


def audit_gold(lake: Lake) -> DataFrame:
    """Return data quality metrics for the gold tables, building any missing tables first."""
    if not all(map(lake.holds, AUDITS)):
        lake.ensure(INDICATOR)
    gold_dfs = run_concurrently(lake.spark, lake.ensure, AUDITS)
    return union_by_name(
        audit_table(df, *AUDITS[table]).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, df in zip(AUDITS, gold_dfs, strict=True)
    )


def gold_full_build(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the three gold tables from the silver layer and report their row counts."""
    tables = rebuild_gold(Lake(spark, raw_dir, lake_dir))
    return summarise_tables(tables, F.count_distinct("sigla_uf").alias("states"))


def gold_quality_report(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count nulls and duplicate keys in the gold tables. Quality issues never fail the job."""
    return audit_gold(Lake(spark, raw_dir, lake_dir))
