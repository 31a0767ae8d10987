"""Predict the risk that a municipal network misses its next target and evaluate the ranking.

Average precision is the primary metric because ROC AUC is overly optimistic when misses are rare.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.arithmetic import clamp, rounded_difference, logistic
from cartilha.functions.networks import MUNICIPAL
from cartilha.operators.evaluation import compute_ranking_metrics
from cartilha.plans.gold.attainment import compare_to_targets
from cartilha.plans.gold.evolution import LATER
from cartilha.plans.models.features import with_next_target, with_previous_indicator
from cartilha.plans.models.linear import LinearModel, fit
from cartilha.plans.models.reports import write_accuracy_report
from cartilha.plans.models.signals import FEATURE_COLUMNS, build_yearly_features
from cartilha.plans.silver.directory import DIRECTORY
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.plans.silver.pupils import PUPILS, filter_by_networks
from cartilha.plans.silver.targets import MUNICIPAL_TARGETS
from cartilha.sources.lake import Lake

RISK_FEATURES = ("target_gap", *FEATURE_COLUMNS)


def build_risk_dataset(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Return rows that have a next-year target, with risk features and the `missed` label.

    The same gap to a target is less informative for a small network than for a large one, so
    each feature is scaled by `sqrt(reliability)` to account for sampling noise.
    """
    target = F.col("next_target")
    dataset = with_next_target(features, targets).filter(target.isNotNull())
    gaps = {name: F.col(name) for name in FEATURE_COLUMNS}
    gaps["target_gap"] = clamp(target - F.col("level"), -100.0, 100.0)
    scaled_features = {name: gap * F.sqrt("reliability") for name, gap in gaps.items()}
    return dataset.withColumns(
        scaled_features | {"missed": F.col("next_indicator") < target}
    )


def predict_risk(
    dataset: DataFrame, feature_cols: Sequence[str], year: int
) -> tuple[DataFrame, LinearModel]:
    """Train on earlier years and return the rows for `year` with a `risk` score, plus the model."""
    model = fit(dataset.filter(F.col("ano") < year), feature_cols, F.col("missed"))
    risk = F.round(logistic(model.total()), 4)
    return dataset.filter(F.col("ano") == year).withColumn("risk", risk), model


def evaluate_risk_model(predictions: DataFrame) -> DataFrame:
    """Compute ranking metrics for the risk model and a distance-to-target baseline."""
    labelled_df = predictions.filter("missed IS NOT NULL").select(
        (F.col("ano") + 1).alias("ano"),
        "missed",
        F.col("risk").alias("model"),
        rounded_difference("next_target", "indicador_alfabetizacao").alias(
            "distance_to_target"
        ),
    )
    scores = labelled_df.unpivot(
        ["ano", "missed"], ["model", "distance_to_target"], "method", "score"
    )
    return compute_ranking_metrics(scores, ["ano", "method"], "score", "missed")


def evaluate_target_gap_baseline(indicator: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute yearly ranking metrics, scoring risk as the target minus the prior year's result."""
    municipal_indicator = filter_by_networks(indicator, [MUNICIPAL]).filter(
        "id_municipio IS NOT NULL"
    )
    results = compare_to_targets(with_previous_indicator(municipal_indicator), targets)
    scores = results.dropna(
        subset=["indicador_alfabetizacao", "previous_indicator"]
    ).select(
        "ano",
        rounded_difference("meta_alfabetizacao", "previous_indicator").alias("score"),
        (~F.col("atingiu_meta")).alias("missed"),
    )
    return compute_ranking_metrics(scores, ["ano"], "score", "missed")


def _predict_and_evaluate(lake: Lake, year: int) -> tuple[DataFrame, DataFrame]:
    features = build_yearly_features(lake.get(PUPILS), lake.get(DIRECTORY), year)
    predictions, _ = predict_risk(
        build_risk_dataset(features, lake.get(MUNICIPAL_TARGETS)), RISK_FEATURES, year
    )
    return predictions, write_accuracy_report(
        lake, "risk_accuracy", evaluate_risk_model(predictions)
    )


def predict_target_miss(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None, *, year: int = LATER
) -> DataFrame:
    """Predict the probability that each municipality misses its target in `year + 1`.

    If the training data is empty or has only one class, every risk is 0.5. If actuals for
    `year + 1` exist, ranking metrics are written to `reports/risk_accuracy`.
    """
    predictions, _ = _predict_and_evaluate(Lake(spark, raw_dir, lake_dir), year)
    return predictions.selectExpr(
        "id_municipio",
        f"indicador_alfabetizacao AS indicador_{year:d}",
        f"next_target AS meta_{year + 1:d}",
        "risk",
    )


def risk_accuracy(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None, *, year: int = LATER
) -> DataFrame:
    """Evaluate `year` risk scores and a distance-to-target baseline against `year + 1` actuals."""
    _, metrics = _predict_and_evaluate(Lake(spark, raw_dir, lake_dir), year)
    return metrics


def evaluate_risk_ranking(
    spark: SparkSession, raw_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Evaluate the distance-to-target ranking of municipalities for each year."""
    lake = Lake(spark, raw_dir, lake_dir)
    return evaluate_target_gap_baseline(
        lake.get(INDICATOR), lake.get(MUNICIPAL_TARGETS)
    )
