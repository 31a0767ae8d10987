"""Tests that data quality checks apply the configured rules and detect violations."""

import pytest

from cartilha.operators.reshape import create_literal_df
from cartilha.plans.gold.build import audit_table
from cartilha.plans.quality.double_counting import check_network_levels
from cartilha.plans.quality.literacy import check_official_indicator
from cartilha.plans.quality.raw import (
    check_not_null,
    check_rows_by_year,
    check_unique_grain,
)
from cartilha.plans.quality.rules import load_rules_for_tests
from tests.comparison import to_sorted_tuples
from tests.tables import make_pupil


@pytest.fixture
def rule_file(tmp_path):
    def write_rules(text):
        (tmp_path / "rules.toml").write_text(text)
        return str(tmp_path / "rules.toml")

    return write_rules


def test_checks_use_tables_and_columns_from_rules_file(spark, raw_dir_with, rule_file):
    rules_path = rule_file(
        '[alunos]\nunique = ["id_escola"]\nnot_null = ["id_escola"]\nexpected_rows = {2024 = 3}'
    )
    rows = [make_pupil(id_escola="\t")] * 2 + [
        make_pupil(ano=year, id_escola=None) for year in (None, 2023)
    ]
    raw_dir = raw_dir_with(alunos=[*rows, make_pupil()])
    assert to_sorted_tuples(check_unique_grain(spark, raw_dir, rules=rules_path)) == [
        ("alunos", 5, 3, 2, 1, False)
    ]
    assert to_sorted_tuples(check_not_null(spark, raw_dir, rules=rules_path)) == [
        ("alunos", "id_escola", 5, 2, 2, False)
    ]
    assert check_rows_by_year(spark, raw_dir, rules=rules_path).collect() == [
        ("alunos", 2023, 1, None, True, None, None),
        ("alunos", 2024, 3, 1, True, 3, True),
        ("alunos", None, 1, None, False, None, None),
    ]


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ('[alunos]\nunique = ["id"]', "alunos has no column id"),
        ("[pupils]", "not a raw table"),
        ("[alunos]", "has unique"),
    ],
)
def test_rejects_invalid_rules(rule_file, rules, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_rules_for_tests("unique", path=rule_file(rules))


def test_distinguishes_mixed_levels_from_double_counting(spark, raw_dir_with):
    expected = {
        "23": (False, False),
        "35": (True, True),
        "45": (True, False),
        "56": (False, True),
    }
    rows = [
        {"id_municipio": codes, "rede": code}
        for codes in expected
        for code in codes * 2
    ]
    actual = check_network_levels(spark, raw_dir_with(municipio=rows)).collect()
    assert {
        row.id_municipio: (row.mixed_levels, row.double_counts) for row in actual
    } == expected


def test_national_rate_tolerance_is_inclusive(spark, raw_dir_with):
    rows = [
        make_pupil(score, score, ano=year)
        for year in (1, 2, 3)
        for score in ("700", "800")
    ]
    official_rates = {1: 50.05, 2: 50.06, 4: 50.0}
    result_df = check_official_indicator(
        spark, raw_dir_with(alunos=rows), announced=official_rates
    )
    assert dict(result_df.select("ano", "passed").collect()) == {
        1: True,
        2: False,
        3: None,
        4: False,
    }


def test_audit_counts_nulls_and_duplicate_keys(spark):
    df = create_literal_df(
        spark, [(1, None), (1, 2), (1, 3), (2, None)], "k bigint, v bigint"
    )
    metrics = dict(audit_table(df, ("k",), {"v": "v_nulo"}).collect())
    assert metrics == {"total_registros": 4, "v_nulo": 2, "duplicados": 1}
