"""Test jobs on a small assessment dataset with hand-calculated expected results.

Weight of literate pupils / total weight:        2023      2024
    TOWN (AC), municipal schools A and B         1/2       3/4
    TOWN (AC), state school C                     -        0/2
    OTHER_TOWN (AC), municipal school D          2/2       1/4
"""

from datetime import date, datetime

import pytest

from cartilha.jobs import JOBS
from tests.comparison import assert_same_rows
from tests.tables import (
    OTHER_TOWN,
    TOWN,
    make_message,
    place,
    make_pupil,
    make_target_report,
    make_submission,
)

pytestmark = pytest.mark.side_by_side

PUPILS = [
    (2023, TOWN, "3", "A", "800", "1"),
    (2023, TOWN, "3", "A", "700", "1"),
    (2023, OTHER_TOWN, "3", "D", "800", "2"),
    (2024, TOWN, "3", "A", "800", "3"),
    (2024, TOWN, "3", "B", "700", "1"),
    (2024, TOWN, "2", "C", "700", "2"),
    (2024, OTHER_TOWN, "3", "D", "800", "1"),
    (2024, OTHER_TOWN, "3", "D", "700", "3"),
]

# Job name -> (filter predicate, expected rows).
EXPECTED = {
    "gold_state_summary": ("true", [(2024, "AC", 2, 50.0, 65.0, 1, 50.0)]),
    "reconcile_municipal_rates": (
        f"ano = 2024 AND id_municipio = '{TOWN}'",
        [
            (2024, TOWN, "2", 0.0, None, 0, None, "computed"),
            (2024, TOWN, "3", 75.0, 72.5, 2, 2.5, "both"),
            (2024, TOWN, "4", None, None, 1, None, "published"),
        ],
    ),
    # The pooled weighted rate is 3/6; a simple mean of the two rates would give 37.5.
    "reconcile_public_aggregate": ("true", [(2024, TOWN, 55.0, 3, 2, 50.0, -5.0)]),
    "reconcile_state_rates": ("true", [(2024, "AC", "5", 42.0, 5, 40.0, -2.0)]),
    "inequality_by_territory": (
        "ano = 2024 AND rede = '3' AND dimension = 'capital_uf'",
        [
            (2024, "3", "capital_uf", "1", 2, 75.0, 50.0, 25.0),
            (2024, "3", "capital_uf", "0", 2, 25.0, 50.0, -25.0),
        ],
    ),
    # Municipal means deviate by 25 from the overall mean of 775, and half the pupils (by weight)
    # deviate by 50 from their school's mean.
    "inequality_decomposition": (
        "ano = 2023 AND score_variance > 0",
        [(2023, "municipality", 625.0, 33.33), (2023, "pupil", 1250.0, 66.67)],
    ),
    # The effects sum to the overall rate change, from 75 to 40.
    "change_decomposition": (
        "true",
        [
            ("Norte", "3", 1.0, 0.8, 75.0, 50.0, -22.5, -12.5),
            ("Norte", "2", 0.0, 0.2, None, 0.0, 0.0, 0.0),
        ],
    ),
    "school_indicator": (
        "ano = 2024 AND id_escola IN ('A', 'B')",
        [
            (2024, TOWN, "3", "A", 1, 100.0, 100.0, 75.0, 25.0, 1),
            (2024, TOWN, "3", "B", 1, 100.0, 0.0, 75.0, -75.0, 2),
        ],
    ),
    # The shortfall is 60% of the total weight (4) minus the weight of literate pupils (1).
    "priority_municipalities": (
        "true",
        [(2024, "AC", 1, OTHER_TOWN, "Vila", 25.0, 60.0, 1.4, 100.0)],
    ),
    "target_revisions": ("true", [(TOWN, "3", 2026, 2024, 2023, 80.0, 85.0, 5.0)]),
    "target_trajectory": (
        "true",
        [
            (TOWN, 2026, 75.0, 25.0, 85.0, 5.0, 100.0, True),
            (OTHER_TOWN, 2025, 25.0, -75.0, 65.0, 40.0, 0.0, False),
        ],
    ),
    "targets_at_three_levels": (
        "ano = 2024",
        [
            (2024, TOWN, "3", "AC", 75.0, 70.0, 20.0, 80.0, 2),
            (2024, TOWN, "2", "AC", 0.0, None, 42.0, 80.0, 0),
            (2024, OTHER_TOWN, "3", "AC", 25.0, 60.0, 20.0, 80.0, 1),
        ],
    ),
    "state_targets_vs_results": (
        "true",
        [(2024, "AC", 42.0, 42.0, 80.0, 0.0, -38.0, True, False)],
    ),
    # The municipality ranked as lower risk (distance to target -40 vs. 20) missed its target.
    "evaluate_risk_ranking": ("true", [(2024, 2, 1, 0.5, 0.0)]),
    "check_coverage": ("ano = 2024", [(2024, "AC", 3, 2, 1, 1, 200 / 3)]),
    "check_relationships": (
        "true",
        [
            ("uf", "sigla_uf", " ac", 1, True),
            ("alunos_streaming", "id_municipio", "9" * 7, 2, False),
        ],
    ),
    "stream_arrival_delay": ("true", [(date(2024, 10, 21), "AC", 4, 1, 1, 1, 3601)]),
    # (Fractional income rank, rate): (0.2, 25) for the poorer municipality, (0.7, 50) for the richer.
    "income_gradient": (
        "ano = 2024 AND area = 'AC'",
        [(2024, "state", "AC", 5, 2, 40.0, 50.0)],
    ),
    # Two distinct values are two standard deviations apart, and the other features are constant.
    "peer_benchmark": (
        f"id_municipio = '{TOWN}'",
        [(TOWN, OTHER_TOWN, 1, 2.0, 75.0, 25.0, 25.0)],
    ),
}


@pytest.fixture(scope="module")
def example(raw_dir_with):
    def make_published_rate(network, rate, **overrides):
        return {
            "ano": 2024,
            "id_municipio": TOWN,
            "rede": network,
            "taxa_alfabetizacao": rate,
        } | overrides

    def make_message_at(message_id, *time_parts):
        return make_message(
            message_id,
            make_submission(),
            ts_publicacao=datetime(2024, 10, 21, *time_parts),
        )

    def make_census_row(municipality_id, income):
        constant_features = {"alfabetizacao_adultos": "80", "taxa_urbanizacao": "50"}
        return {
            "id_municipio": municipality_id,
            "renda_per_capita": income,
        } | constant_features

    columns = ("ano", "id_municipio", "rede", "id_escola", "proficiencia", "peso_aluno")
    pupils = [
        make_pupil(str(index), **dict(zip(columns, row)))
        for index, row in enumerate(PUPILS)
    ]
    return raw_dir_with(
        alunos=pupils,
        alunos_streaming=[
            make_submission(**pupils[3]),
            make_submission("4", "701"),
            *[make_submission("new", id_municipio="9" * 7)] * 2,
        ],
        mensagens_alunos=[
            make_message_at(1, 9, 0, 0),
            *[make_message_at(2, 9, 0, 1)] * 2,
            make_message_at(3, 7),
            make_message(4, "{"),
        ],
        municipio=list(map(make_published_rate, "3345", ["70", "72.5", "?", "55"])),
        uf=[make_published_rate("5", "42", sigla_uf=" ac")],
        meta_alfabetizacao_municipio=[
            make_target_report(2023, "Municipal", {2024: 70.0, 2026: 80.0}),
            make_target_report(2024, "Municipal", {2024: 70.0, 2026: 85.0}),
            make_target_report(
                2023, "Municipal", {2024: 60.0, 2025: 65.0}, id_municipio=OTHER_TOWN
            ),
        ],
        meta_alfabetizacao_uf=[
            make_target_report(2024, "Pública", {2024: 42.0}),
            make_target_report(2023, "Municipal", {2024: 20.0}),
        ],
        meta_alfabetizacao_brasil=[make_target_report(2023, "Pública", {2024: 80.0})],
        diretorio_municipio=[
            place(
                municipality_id,
                nome_regiao="Norte",
                capital_uf=int(municipality_id == TOWN),
            )
            for municipality_id in (TOWN, OTHER_TOWN, "1200003")
        ],
        socioeconomico_municipio=[
            make_census_row(TOWN, "900"),
            make_census_row(OTHER_TOWN, "400"),
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_results(spark, example, job):
    predicate, expected = EXPECTED[job]
    assert_same_rows(JOBS[job](spark, example).filter(predicate), expected)


def test_merge_keeps_higher_score_and_prefers_batch_on_tie(spark, example):
    merged_df = JOBS["merge_batch_and_stream"](spark, example).filter("in_stream")
    assert_same_rows(
        merged_df.select("id_aluno", "proficiencia", "origin", "in_batch"),
        [
            ("3", 800, "batch", True),
            ("4", 701, "stream", True),
            ("new", 750, "stream", False),
        ],
    )
