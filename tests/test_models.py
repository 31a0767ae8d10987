"""Tests for the models, with predictions evaluated on a held-out year."""

import numpy as np
import pandas as pd
import pytest

from cartilha.plans.models.enrichment import enriched_risk_model
from cartilha.plans.models.forecast import forecast_accuracy, forecast_indicator
from cartilha.plans.models.profiles import PROFILE_FEATURES, cluster_vulnerability
from cartilha.plans.models.risk import predict_target_miss, risk_accuracy
from tests.comparison import assert_matches_sql, to_sorted_tuples, run_sql
from tests.tables import (
    TOWN,
    make_edge_case_tables,
    place,
    make_pupil,
    make_target_report,
)

pytestmark = pytest.mark.side_by_side

RATED_MUNICIPALITIES_SQL = (
    "FROM municipal_features WHERE indicador_alfabetizacao IS NOT NULL"
)


@pytest.fixture(scope="module")
def raw_dir(raw_dirs):
    return raw_dirs["sf0.1"]


@pytest.fixture(scope="module")
def outcomes(raw_dir):
    sql = f"SELECT id_municipio, indicador_alfabetizacao AS actual {RATED_MUNICIPALITIES_SQL} AND ano = 2025"
    return run_sql(raw_dir, sql).df()


@pytest.fixture(scope="module")
def steady_towns_dir(raw_dir_with):
    """Edge-case tables plus 300 small municipalities, each resampled yearly around a fixed mean."""
    rng = np.random.default_rng(11)
    tables = make_edge_case_tables()
    for index, mean_score in enumerate(rng.normal(745, 12, size=300)):
        municipality_id = f"29{index:05}"
        targets = dict.fromkeys((2024, 2025), rng.uniform(30, 80))
        tables["diretorio_municipio"].append(place(municipality_id, "BA"))
        tables["meta_alfabetizacao_municipio"].append(
            make_target_report(2023, "3", targets, id_municipio=municipality_id)
        )
        tables["alunos"] += [
            make_pupil(
                f"{municipality_id}{pupil_index}",
                f"{score:.2f}",
                id_municipio=municipality_id,
                ano=year,
            )
            for year in (2023, 2024, 2025)
            for pupil_index, score in enumerate(rng.normal(mean_score, 40, size=10))
        ]
    return raw_dir_with(**tables)


def average_precision(scores, labels):
    return np.mean([labels[scores >= threshold].mean() for threshold in scores[labels]])


def test_forecast_beats_last_result_baseline(spark, raw_dir, outcomes, lake_dir):
    predictions = (
        forecast_indicator(spark, raw_dir, lake_dir).toPandas().merge(outcomes)
    )
    rmse = {
        method: np.sqrt(np.mean((predictions[column] - predictions.actual) ** 2))
        for method, column in {
            "model": "forecast_2025",
            "last_result": "indicador_2024",
        }.items()
    }
    assert len(predictions) > 1000 and predictions.forecast_2025.between(0, 100).all()
    assert rmse["model"] <= 0.95 * rmse["last_result"]
    report_rows = spark.read.parquet(f"{lake_dir}/reports/forecast_accuracy").collect()
    assert {
        row.method: row.root_mean_squared_error for row in report_rows
    } == pytest.approx(rmse)


def test_risk_model_beats_base_rate_and_ranks_no_worse_than_distance_baseline(
    spark, raw_dir, outcomes, lake_dir
):
    predictions = (
        predict_target_miss(spark, raw_dir, lake_dir).toPandas().merge(outcomes)
    )
    missed = predictions.actual < predictions.meta_2025
    distance = (predictions.meta_2025 - predictions.indicador_2024).round(2)
    precision = {
        "model": average_precision(predictions.risk, missed),
        "distance_to_target": average_precision(distance, missed),
    }
    assert len(predictions) > 1000 and predictions.risk.between(0, 1).all()
    assert precision["model"] >= precision["distance_to_target"]
    assert np.mean((predictions.risk - missed) ** 2) <= 0.95 * missed.var(ddof=0)
    report_rows = spark.read.parquet(f"{lake_dir}/reports/risk_accuracy").collect()
    assert {row.method: row.average_precision for row in report_rows} == pytest.approx(
        precision
    )


def test_forecast_and_risk_models_learn_regression_to_the_mean(spark, steady_towns_dir):
    errors = {
        row.method: row for row in forecast_accuracy(spark, steady_towns_dir).collect()
    }
    model = errors["model"]
    baseline = errors["last_result"]
    assert model.municipalities == baseline.municipalities >= 300
    assert model.root_mean_squared_error < 0.9 * baseline.root_mean_squared_error
    accuracy_df = risk_accuracy(spark, steady_towns_dir)
    precision = dict(accuracy_df.select("method", "average_precision").collect())
    assert precision["model"] > precision["distance_to_target"]


def test_enriched_model_explains_every_municipality_and_beats_distance_baseline(
    spark, steady_towns_dir, lake_dir
):
    explanations_df = enriched_risk_model(spark, steady_towns_dir, lake_dir)
    top_factors_df = explanations_df.where("factor_rank = 1 AND risk BETWEEN 0 AND 1")
    eligible_sql = f"SELECT id_municipio {RATED_MUNICIPALITIES_SQL} AND ano = 2024 AND next_target IS NOT NULL"
    assert_matches_sql(
        top_factors_df.select("id_municipio"), steady_towns_dir, eligible_sql
    )
    accuracy_df = spark.read.parquet(f"{lake_dir}/reports/enriched_risk_accuracy")
    precision = dict(accuracy_df.select("method", "average_precision").collect())
    assert precision["model"] > precision["distance_to_target"]


@pytest.mark.parametrize(
    ("job", "given", "condition"),
    [
        (forecast_indicator, "", "true"),
        (predict_target_miss, ", next_target AS meta_2025", "next_target IS NOT NULL"),
    ],
)
def test_predicts_every_rated_municipality_without_label_leakage(
    spark, raw_dir_with, odd_dir, job, given, condition
):
    predictions_df = job(spark, odd_dir)
    inputs_sql = f"SELECT id_municipio, indicador_alfabetizacao AS indicador_2024 {given} {RATED_MUNICIPALITIES_SQL}"
    inputs_df = predictions_df.drop(predictions_df.columns[-1])
    assert_matches_sql(
        inputs_df, odd_dir, f"{inputs_sql} AND ano = 2024 AND {condition}"
    )
    tables = make_edge_case_tables()
    tables["alunos"] = [row for row in reversed(tables["alunos"]) if row["ano"] != 2025]
    assert to_sorted_tuples(
        job(spark, raw_dir_with(**tables)).dropna()
    ) == to_sorted_tuples(predictions_df)


def test_models_fall_back_to_defaults_without_training_data(spark, raw_dir_with):
    raw_dir = raw_dir_with(
        alunos=[make_pupil(), make_pupil("2", "700")],
        meta_alfabetizacao_municipio=[
            make_target_report(2024, "Municipal", {2025: 90.0})
        ],
    )
    assert to_sorted_tuples(forecast_indicator(spark, raw_dir)) == [(TOWN, 50.0, 50.0)]
    assert to_sorted_tuples(predict_target_miss(spark, raw_dir)) == [
        (TOWN, 50.0, 90.0, 0.5)
    ]


def test_predictive_external_feature_is_ranked_as_top_factor(
    spark, raw_dir_with, tmp_path
):
    # Synthetic data: all municipalities start equal and only high-income ones meet their target.
    incomes = {f"12000{index:02}": 1000.0 + 100 * index for index in range(40)}
    pupils = [
        make_pupil(
            f"{municipality_id}{score}", score, id_municipio=municipality_id, ano=year
        )
        for municipality_id, income in incomes.items()
        for year in (2023, 2024)
        for score in ("750", "744" if year == 2024 and income >= 3000 else "742")
    ]
    targets = [
        make_target_report(
            2023, "3", {2024: 75.0, 2025: 75.0}, id_municipio=municipality_id
        )
        for municipality_id in incomes
    ]
    context = pd.DataFrame(
        {"id_municipio": list(incomes), "income": list(incomes.values())}
    )
    context.loc[20, "income"] = float("nan")
    pd.concat([context, context]).assign(note="text").to_parquet(
        tmp_path / "context", index=False
    )

    raw_dir = raw_dir_with(alunos=pupils, meta_alfabetizacao_municipio=targets)
    explanations = enriched_risk_model(
        spark, raw_dir, socioeconomic=str(tmp_path / "context")
    ).toPandas()
    top_factors = (
        explanations[explanations.factor_rank == 1]
        .set_index("id_municipio")
        .sort_index()
    )
    assert list(top_factors.index) == list(incomes)
    assert top_factors.risk.iloc[0] > 0.9 > 0.1 > top_factors.risk.iloc[-1]
    assert top_factors.factor.iloc[0] == "context_income"
    log_odds = np.log(top_factors.risk / (1 - top_factors.risk))
    assert (
        np.ptp(log_odds - explanations.groupby("id_municipio").contribution.sum())
        < 0.02
    )


def test_profiles_are_stable_compact_and_ordered(spark, raw_dir):
    def inertia(points, labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    profiles_df = cluster_vulnerability(spark, raw_dir)
    sql = f"SELECT id_municipio, {', '.join(PROFILE_FEATURES)} {RATED_MUNICIPALITIES_SQL} AND ano = 2024 AND score_spread >= 0"
    assert_matches_sql(profiles_df.drop("profile"), raw_dir, sql)
    rows = profiles_df.orderBy("indicador_alfabetizacao", "id_municipio").toPandas()
    features = rows[list(PROFILE_FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(rows.profile).mean()
    nearest_profile = ((points.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert list(centroids.indicador_alfabetizacao.sort_values().index) == [1, 2, 3, 4]
    assert np.mean(nearest_profile == rows.profile) >= 0.97
    assert inertia(points, rows.profile) <= inertia(points, rows.index * 4 // len(rows))
    spark.conf.set("spark.sql.shuffle.partitions", 5)
    assert to_sorted_tuples(cluster_vulnerability(spark, raw_dir)) == to_sorted_tuples(
        profiles_df
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([600] * 30 + [601, 602, 900], [1] * 30 + [2, 3, 4]),
        ([700, 700, 800], [1, 1, 2]),
        ([700], [1]),
    ],
    ids=["four points", "two points", "one point"],
)
def test_profile_count_is_limited_by_distinct_points(
    spark, raw_dir_with, scores, expected
):
    rows = [
        make_pupil(str(n), str(score), id_municipio=f"{n:07}")
        for n, score in enumerate(scores)
    ]
    actual = to_sorted_tuples(cluster_vulnerability(spark, raw_dir_with(alunos=rows)))
    assert [row[-1] for row in actual] == expected
