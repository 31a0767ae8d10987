"""Compute the change in each municipal network's indicator between two years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import rounded_difference
from cartilha.functions.networks import MUNICIPAL
from cartilha.plans.silver.directory import (
    DIRECTORY,
    LOCATION_COLUMNS,
    with_location_columns,
)
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.sources.lake import Lake, Table

# Years compared in the gold table. They are part of its column names.
EARLIER, LATER = 2023, 2024


def compare_years(
    indicator: DataFrame,
    start_year: int = EARLIER,
    end_year: int = LATER,
    network: str = MUNICIPAL,
) -> DataFrame:
    """Return the change and trend for each municipality where the network has a rate in both years.

    Rates are pivoted into `indicador_YEAR` columns in a single aggregation, which reads the
    indicator once and avoids a self-join.
    """
    year_col = F.col("ano")
    rate_col = F.col("indicador_alfabetizacao")
    cols_by_year = {year: f"indicador_{year}" for year in (start_year, end_year)}
    pivoted_df = (
        indicator.filter(
            (F.col("rede") == network) & year_col.isin(start_year, end_year)
        )
        .groupBy("id_municipio")
        .agg(
            *(
                F.max(F.when(year_col == year, rate_col)).alias(name)
                for year, name in cols_by_year.items()
            )
        )
        .dropna()
    )
    before = F.col(cols_by_year[start_year])
    after = F.col(cols_by_year[end_year])
    trend = (
        F.when(after > before, "MELHOROU")
        .when(after < before, "PIOROU")
        .otherwise("ESTAVEL")
    )
    return pivoted_df.withColumns(
        {
            "variacao_pontos": rounded_difference(after, before),
            "situacao_evolucao": trend,
        }
    )


EVOLUTION = Table(
    "gold",
    "evolucao_indicador_municipio",
    f"""
    id_municipio string, nome_municipio string, sigla_uf string, nome_uf string,
    nome_regiao string, indicador_{EARLIER} double, indicador_{LATER} double,
    variacao_pontos double, situacao_evolucao string
    """,
    lambda lake: with_location_columns(
        compare_years(lake.get(INDICATOR)), lake.get(DIRECTORY), *LOCATION_COLUMNS
    ),
)


def gold_indicator_evolution(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each municipal network's change from 2023 to 2024 with a trend label."""
    return Lake(spark, raw_dir, lake_dir).rebuild(EVOLUTION)
