"""Tests for silver and gold business rules, using datasets small enough to check by hand."""

from dataclasses import replace
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cartilha.plans import refresh
from cartilha.plans.gold import build as gold_build
from cartilha.plans.gold.attainment import ATTAINMENT, STATE_SUMMARY
from cartilha.plans.gold.evolution import EVOLUTION
from cartilha.plans.silver.consolidated import (
    CONSOLIDATED,
    consolidated_year_state_read,
)
from cartilha.plans.silver.indicator import INDICATOR
from cartilha.plans.silver.pupils import PUPILS
from cartilha.sources.lake import Lake
from tests.comparison import (
    assert_matches_job_sql,
    assert_same_rows,
    get_query_plan,
    to_sorted_tuples,
)
from tests.tables import OTHER_TOWN, TOWN, place, make_pupil, make_target_report

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def derive(application, raw_dir_with):
    return lambda table, **raw_tables: Lake(
        application, raw_dir_with(**raw_tables)
    ).get(table)


def test_deduplication_keeps_highest_numeric_score_and_breaks_ties_lexicographically(
    derive,
):
    rows = [
        *(make_pupil("number", score) for score in ("99", "743", None, "NaN")),
        *(make_pupil("tie", "743", id_escola=school) for school in ("b", None)),
        make_pupil("tie", "7.43e2", id_escola="a"),
        *(make_pupil(None, score) for score in ("600", "742.99")),
    ]
    deduplicated_df = derive(PUPILS, alunos=rows)
    actual_df = deduplicated_df.select(
        "id_aluno", "id_escola", "proficiencia", "alfabetizado_calculado"
    )
    assert to_sorted_tuples(actual_df) == [
        ("number", "10000001", 743.0, True),
        ("tie", "a", 743.0, True),
        (None, "10000001", 742.99, False),
    ]


def test_validity_uses_three_valued_logic_and_invalid_rows_are_retained(derive):
    flag_pairs = product("10x", repeat=2)
    rows = [
        make_pupil(a + b, presenca=a, preenchimento_caderno=b) for a, b in flag_pairs
    ]
    validity = dict(
        derive(PUPILS, alunos=rows).select("id_aluno", "registro_valido").collect()
    )
    invalid = ["10", "01", "00", "0x", "x0"]
    unknown = ["1x", "x1", "xx"]
    assert validity == {"11": True} | dict.fromkeys(invalid, False) | dict.fromkeys(
        unknown
    )


def test_indicator_sums_weights_of_valid_pupils_only(derive):
    groups = {
        "mixed": [
            {"peso_aluno": "3"},
            {"proficiencia": "700"},
            {"proficiencia": None, "peso_aluno": "2"},
            {"presenca": "0", "peso_aluno": "50"},
            {"peso_aluno": None},
        ],
        "nobody valid": [{"presenca": "x"}],
        "no weights": [{"peso_aluno": ""}],
    }
    rows = [
        make_pupil(f"{name}{i}", id_municipio=name, **overrides)
        for name, pupils in groups.items()
        for i, overrides in enumerate(pupils)
    ]
    assert_same_rows(
        derive(INDICATOR, alunos=rows).drop("ano", "rede"),
        [
            ("mixed", 5, 6.0, 3.0, 50.0),
            ("nobody valid", 1, 0.0, 0.0, None),
            ("no weights", 1, None, None, None),
        ],
    )


def test_state_and_national_target_joins_fan_out_and_require_a_municipal_target(derive):
    consolidated_df = derive(
        CONSOLIDATED,
        alunos=[
            make_pupil(),
            make_pupil("2", id_municipio=OTHER_TOWN),
            make_pupil("3", rede="4"),
        ],
        diretorio_municipio=[place(), place(), place(OTHER_TOWN)],
        meta_alfabetizacao_municipio=[
            make_target_report(2024, label, {2025: 60.0})
            for label in ("Municipal", "Privada")
        ],
        meta_alfabetizacao_uf=[
            make_target_report(2024, "Municipal", {2025: 61.0}),
            make_target_report(2024, "Pública", {2025: 62.0}),
        ],
        meta_alfabetizacao_brasil=[make_target_report(2024, "Pública", {2025: 63.0})],
    )
    actual_df = consolidated_df.select(
        "id_municipio", "rede", "meta_uf", "meta_brasil", "diferenca_meta"
    )
    assert to_sorted_tuples(actual_df) == [
        (TOWN, "3", 61.0, 63.0, 40.0),
        (TOWN, "3", 62.0, 63.0, 40.0),
        (TOWN, "4", None, None, 40.0),
        (OTHER_TOWN, "3", None, None, None),
    ]
    assert "NestedLoop" not in get_query_plan(consolidated_df)


def test_attainment_uses_latest_populated_target_and_is_false_for_null_rate(derive):
    reports = [
        (None, 99.0),
        (2022, 90.0),
        (2023, 50.0),
        (2023, 40.0),
        (2024, float("nan")),
    ]
    attainment_df = derive(
        ATTAINMENT,
        alunos=[
            make_pupil(),
            make_pupil("2", "700"),
            make_pupil("3", id_municipio=OTHER_TOWN, presenca="0"),
        ],
        meta_alfabetizacao_municipio=[
            make_target_report(
                year, " municipal", {2024: target}, id_municipio=municipality_id
            )
            for (year, target), municipality_id in product(reports, (TOWN, OTHER_TOWN))
        ],
    )
    assert to_sorted_tuples(
        attainment_df.select("id_municipio", *ATTAINMENT.columns[-4:])
    ) == [
        (TOWN, 50.0, 50.0, 0.0, True),
        (OTHER_TOWN, None, 50.0, None, False),
    ]


def test_trends_are_labelled_for_municipalities_with_rates_in_both_years(derive):
    scores = {"up": "700 750", "down": "750 700", "same": "750 800", "gone": "750"}
    rows = [
        make_pupil(municipality_id, score, id_municipio=municipality_id, ano=year)
        for municipality_id, yearly_scores in scores.items()
        for year, score in enumerate(yearly_scores.split(), start=2023)
    ]
    trends_df = derive(EVOLUTION, alunos=rows).select(
        "id_municipio", "situacao_evolucao"
    )
    assert dict(trends_df.collect()) == {
        "up": "MELHOROU",
        "down": "PIOROU",
        "same": "ESTAVEL",
    }


def test_year_filter_is_pushed_down_through_deduplication(spark, odd_dir):
    plan = get_query_plan(
        Lake(spark, odd_dir).get(INDICATOR).filter("ano = 2024"), "formatted"
    )
    assert "EqualTo(ano,2024)" in plan


def test_attainment_pushes_target_year_filter_down_to_pupil_scan(spark, odd_dir):
    plan = get_query_plan(Lake(spark, odd_dir).get(ATTAINMENT), "formatted")
    (scan,) = [node for node in plan.split("\n\n") if "alunos.parquet" in node]
    assert "PushedFilters: [In(ano, [2024,2025,2026,2027,2028,2029,2030])" in scan


def test_consolidated_files_are_clustered_and_year_read_prunes_other_partitions(
    spark, odd_dir, lake_dir
):
    Lake(spark, odd_dir, lake_dir).rebuild(CONSOLIDATED)
    for file in Path(lake_dir, "silver", CONSOLIDATED.name).glob("ano=*/*.parquet"):
        municipality_ids = (
            pq.ParquetFile(file).read(["id_municipio"])[0].drop_null().to_pylist()
        )
        assert municipality_ids == sorted(municipality_ids)
        if file.parent.name != "ano=2024":
            # Corrupt the file so that the query fails if it is opened.
            file.write_bytes(b"not parquet")
    actual_df = consolidated_year_state_read(spark, odd_dir, lake_dir)
    assert_matches_job_sql(actual_df, odd_dir, "consolidated_year_state_read")
    assert "proporcao_aluno" not in get_query_plan(actual_df, "formatted")
    assert consolidated_year_state_read(
        spark, odd_dir, lake_dir, state="' OR ''='"
    ).isEmpty()


def stop(*_):
    raise InterruptedError


def test_gold_build_stops_at_first_failed_table(spark, odd_dir, lake_dir, monkeypatch):
    build_order = (ATTAINMENT, replace(EVOLUTION, derive=stop), STATE_SUMMARY)
    monkeypatch.setattr(gold_build, "BUILD_ORDER", build_order)
    with pytest.raises(InterruptedError):
        gold_build.gold_full_build(spark, odd_dir, lake_dir)
    assert list(map(Lake(spark, odd_dir, lake_dir).holds, build_order)) == [
        True,
        False,
        False,
    ]


def test_refresh_overwrites_stale_output_from_an_interrupted_run(
    spark, raw_dir_with, odd_dir, lake_dir, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(refresh, "rebuild_gold", stop)
        refresh.end_to_end_refresh(
            spark, raw_dir_with(alunos=[make_pupil("old")]), lake_dir
        )
    summary_df = refresh.end_to_end_refresh(spark, odd_dir, lake_dir)
    assert_matches_job_sql(summary_df, odd_dir, "end_to_end_refresh")
    quality_report_df = spark.read.parquet(f"{lake_dir}/reports/gold_quality")
    assert_matches_job_sql(quality_report_df, odd_dir, "gold_quality_report")
