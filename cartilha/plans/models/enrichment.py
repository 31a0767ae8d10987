"""Predict target-miss risk with socioeconomic features and explain it by feature contribution."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartilha.functions.arithmetic import percent
from cartilha.functions.networks import ATOMIC_NETWORKS, PRIVATE, STATE
from cartilha.plans.gold.evolution import LATER
from cartilha.plans.models.linear import LinearModel
from cartilha.plans.models.reports import write_accuracy_report
from cartilha.plans.models.risk import (
    RISK_FEATURES,
    build_risk_dataset,
    evaluate_risk_model,
    predict_risk,
)
from cartilha.plans.models.signals import build_yearly_features
from cartilha.plans.silver.census import CENSUS, CENSUS_SOURCE
from cartilha.plans.silver.directory import DIRECTORY
from cartilha.plans.silver.pupils import PUPILS, filter_by_networks
from cartilha.plans.silver.targets import MUNICIPAL_TARGETS
from cartilha.session import materialize
from cartilha.sources import files
from cartilha.sources.lake import Lake

CONTEXT_FEATURES = (
    "private_share",
    "state_share",
    "log_enrolment",
    "log_school_size",
    "participation",
    "capital_uf",
    "amazonia_legal",
)


def compute_school_system_features(pupils: DataFrame) -> DataFrame:
    """Compute socioeconomic proxy features per municipality and year from pupils in all networks.

    Private school share is a proxy for family income, enrolment for population, and small school
    size for rural areas.
    """
    enrolment = F.count("*")
    school_count = F.greatest(F.count_distinct("id_escola"), F.lit(1))
    grouped = filter_by_networks(pupils, ATOMIC_NETWORKS).groupBy("ano", "id_municipio")
    return grouped.agg(
        percent(F.count_if(F.col("rede") == PRIVATE), enrolment).alias("private_share"),
        percent(F.count_if(F.col("rede") == STATE), enrolment).alias("state_share"),
        F.log(enrolment).alias("log_enrolment"),
        F.log(enrolment / school_count).alias("log_school_size"),
    )


def aggregate_external_features(df: DataFrame) -> DataFrame:
    """Average the finite values of each numeric feature column per municipality."""
    df = df.toDF(*(re.sub(r"\W", "_", name) for name in df.columns))
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    feature_aggs = [
        F.avg(F.when(F.abs(name) < float("inf"), F.col(name))).alias(f"context_{name}")
        for name in numeric_cols
        if name not in ("id_municipio", "ano")
    ]
    if not feature_aggs:
        raise ValueError("the socioeconomic table has no numeric column")
    return df.groupBy(F.col("id_municipio").cast("string")).agg(*feature_aggs)


def compute_feature_contributions(
    predictions: DataFrame, model: LinearModel
) -> DataFrame:
    """Return one row per municipality and feature with its contribution to the log-odds of a miss.

    Contributions are relative to the average municipality; rank 1 increases the risk the most.
    """
    contribution_structs = [
        F.struct(
            F.lit(name).alias("factor"),
            F.col(name).cast("double").alias("factor_value"),
            F.round(model.contribution(name), 4).alias("contribution"),
        )
        for name in model.slopes
    ]
    rank_window = Window.partitionBy("id_municipio").orderBy(
        F.desc("contribution"), "factor"
    )
    exploded_df = predictions.select(
        "id_municipio", "sigla_uf", "risk", F.inline(F.array(*contribution_structs))
    )
    return exploded_df.withColumn("factor_rank", F.row_number().over(rank_window))


def enriched_risk_model(
    spark: SparkSession,
    raw_dir: str,
    lake_dir: str | None = None,
    *,
    year: int = LATER,
    socioeconomic: str | None = None,
) -> DataFrame:
    """Predict each municipality's risk from its results and context, with feature contributions.

    Census features are included if present in the raw directory. `socioeconomic` is the path to a
    Parquet table with `id_municipio` and additional numeric features. Ranking metrics are written
    to `reports/enriched_risk_accuracy`. Contributions explain the model and are not causal effects.
    """
    lake = Lake(spark, raw_dir, lake_dir)
    pupils = lake.ensure(PUPILS)
    yearly_features = build_yearly_features(pupils, lake.get(DIRECTORY), year)
    school_features = compute_school_system_features(
        pupils.filter(F.col("ano").between(year - 1, year))
    )
    dataset = build_risk_dataset(yearly_features, lake.get(MUNICIPAL_TARGETS)).join(
        school_features, ["ano", "id_municipio"]
    )
    feature_cols = [*RISK_FEATURES, *CONTEXT_FEATURES]
    if files.exists(spark, lake.sources.path(CENSUS_SOURCE)):
        census = lake.get(CENSUS).selectExpr(
            "id_municipio",
            "ln(renda_per_capita) AS log_income",
            "alfabetizacao_adultos AS adult_literacy",
            "taxa_urbanizacao AS urban_share",
        )
        dataset = dataset.join(census, "id_municipio", "left")
        feature_cols += census.columns[1:]
    if socioeconomic:
        external_features = aggregate_external_features(
            spark.read.parquet(socioeconomic)
        )
        dataset = dataset.join(external_features, "id_municipio", "left")
        feature_cols += external_features.columns[1:]
    predictions, model = predict_risk(materialize(dataset), feature_cols, year)
    write_accuracy_report(
        lake, "enriched_risk_accuracy", evaluate_risk_model(predictions)
    )
    return compute_feature_contributions(predictions, model)
