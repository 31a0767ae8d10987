"""Forecast each municipal network's indicator one year ahead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import clamp, round_half_up
from cartilha.plans.gold.evolution import LATER
from cartilha.plans.models.linear import fit
from cartilha.plans.models.reports import write_accuracy_report
from cartilha.plans.models.signals import FEATURE_COLUMNS, build_yearly_features
from cartilha.plans.silver.directory import DIRECTORY
from cartilha.plans.silver.pupils import PUPILS
from cartilha.sources.lake import Lake


def compute_forecasts(features: DataFrame, year: int) -> DataFrame:
    """Train on the transition into `year` and return that year's rows with a `forecast`."""
    level = F.col("level")
    model = fit(
        features.filter(F.col("ano") < year),
        FEATURE_COLUMNS,
        F.col("next_indicator") - level,
    )
    forecast = round_half_up(clamp(level + model.total(), 0.0, 100.0))
    return features.filter(F.col("ano") == year).withColumn("forecast", forecast)


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute RMSE and bias for the model and a naive last-value baseline, where actuals exist."""
    errors_by_method = forecast.filter("next_indicator IS NOT NULL").selectExpr(
        "ano + 1 AS ano",
        "forecast - next_indicator AS model",
        "indicador_alfabetizacao - next_indicator AS last_result",
    )
    errors = errors_by_method.unpivot(
        "ano", ["model", "last_result"], "method", "error"
    )
    return errors.groupBy("ano", "method").agg(
        F.expr("count(*) AS municipalities"),
        F.expr("sqrt(avg(error * error)) AS root_mean_squared_error"),
        F.expr("avg(error) AS bias"),
    )


def _forecast_and_evaluate(lake: Lake, year: int) -> tuple[DataFrame, DataFrame]:
    forecast = compute_forecasts(
        build_yearly_features(lake.get(PUPILS), lake.get(DIRECTORY), year), year
    )
    return forecast, write_accuracy_report(
        lake, "forecast_accuracy", compute_forecast_errors(forecast)
    )


def forecast_indicator(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None, *, year: int = LATER
) -> DataFrame:
    """Forecast each municipality's indicator for `year + 1` using only data up to `year`.

    If actuals for `year + 1` exist, error metrics are written to `reports/forecast_accuracy`.
    """
    forecast, _ = _forecast_and_evaluate(Lake(spark, raw_dir, lake_dir), year)
    return forecast.selectExpr(
        "id_municipio",
        f"indicador_alfabetizacao AS indicador_{year:d}",
        f"forecast AS forecast_{year + 1:d}",
    )


def forecast_accuracy(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None, *, year: int = LATER
) -> DataFrame:
    """Evaluate the forecast made in `year` and a no-change baseline against `year + 1` actuals."""
    _, errors = _forecast_and_evaluate(Lake(spark, raw_dir, lake_dir), year)
    return errors
