"""Tests for repeated, successive and interrupted updates to the pupil and indicator tables."""

from pathlib import Path

import pytest

from cartilha.plans.incremental.indicator import (
    get_current_indicator,
    apply_pupil_changes,
    refresh_indicator_incrementally,
)
from cartilha.plans.incremental.upsert import (
    apply_submissions,
    get_current_pupils,
    upsert_streamed_pupils,
)
from cartilha.plans.silver.indicator import compute_municipal_indicator
from cartilha.plans.silver.pupils import PUPIL_KEY
from cartilha.sources.lake import Lake
from tests.comparison import assert_matches_job_sql, assert_same_rows, to_sorted_tuples
from tests.tables import (
    OTHER_TOWN,
    TOWN,
    add_file,
    make_edge_case_tables,
    make_pupil,
    make_submission,
)

pytestmark = pytest.mark.side_by_side


def test_upsert_applies_only_new_or_higher_scoring_rows_and_is_idempotent(
    spark, raw_dir_with, lake_dir
):
    scores = {"better": ("700", "701"), "equal": ("700", "7e2"), "worse": ("700", "99")}
    scores |= {"first score": (None, "1"), "no score": ("700", None), None: ("1", "2")}
    raw_dir = raw_dir_with(
        alunos=[
            make_pupil(pupil_id, old_score)
            for pupil_id, (old_score, _) in scores.items()
        ],
        alunos_streaming=[make_submission("new", None)]
        + [
            make_submission(pupil_id, new_score)
            for pupil_id, (_, new_score) in scores.items()
        ],
    )
    changes_df = upsert_streamed_pupils(spark, raw_dir, lake_dir)
    assert to_sorted_tuples(
        changes_df.select("id_aluno", "change_type", "previous_score")
    ) == [
        ("better", "updated", 700.0),
        ("first score", "updated", None),
        ("new", "inserted", None),
        (None, "updated", 1.0),
    ]
    assert upsert_streamed_pupils(spark, raw_dir, lake_dir).isEmpty()


def test_refresh_deletes_empty_group_and_retracts_large_weight_without_precision_loss(
    spark, raw_dir_with, lake_dir
):
    raw_dir = raw_dir_with(
        alunos=[
            make_pupil("moves", "700", id_municipio=OTHER_TOWN),
            make_pupil("corrected", "700", peso_aluno="1e30"),
            make_pupil("stays", "700", peso_aluno="2"),
        ],
        alunos_streaming=[make_submission("moves"), make_submission("corrected")],
    )
    assert to_sorted_tuples(
        refresh_indicator_incrementally(spark, raw_dir, lake_dir)
    ) == [
        (2024, TOWN, "3", 2, 3, 0.0, 50.0),
        (2024, OTHER_TOWN, "3", 1, 0, 0.0, None),
    ]
    lake = Lake(spark, raw_dir, lake_dir)
    indicator_df = get_current_indicator(lake, get_current_pupils(lake)).read()
    assert to_sorted_tuples(indicator_df) == [(2024, TOWN, "3", 3, 4.0, 2.0, 50.0)]
    assert refresh_indicator_incrementally(spark, raw_dir, lake_dir).isEmpty()


def test_score_correction_updates_indicator_without_reading_unchanged_pupils(
    spark, raw_dir_with, lake_dir
):
    raw_dir = raw_dir_with(
        alunos=[
            make_pupil("corrected", "700"),
            make_pupil("stays", "700", peso_aluno="3"),
        ],
        alunos_streaming=[make_submission("corrected", "800")],
    )
    lake = Lake(spark, raw_dir, lake_dir)
    pupils = get_current_pupils(lake)
    indicator = get_current_indicator(lake, pupils)
    version = apply_submissions(pupils, lake.raw("alunos_streaming"))
    # Corrupt the initial version's file so that any attempt to read it fails.
    (initial_file,) = Path(pupils.folder).glob("changes/version=0/**/*.parquet")
    initial_file.write_bytes(b"no longer Parquet")
    apply_pupil_changes(indicator, pupils, version)
    assert to_sorted_tuples(indicator.read()) == [(2024, TOWN, "3", 2, 4.0, 1.0, 25.0)]


def test_group_totals_are_null_when_only_null_weights_remain(
    spark, raw_dir_with, lake_dir
):
    raw_dir = raw_dir_with(
        alunos=[
            make_pupil("moves", "700", presenca="0"),
            make_pupil("stays", peso_aluno=None),
        ],
        alunos_streaming=[make_submission("moves", id_municipio=OTHER_TOWN)],
    )
    refresh_indicator_incrementally(spark, raw_dir, lake_dir)
    lake = Lake(spark, raw_dir, lake_dir)
    indicator_df = get_current_indicator(lake, get_current_pupils(lake)).read()
    assert to_sorted_tuples(indicator_df)[0] == (2024, TOWN, "3", 1, None, None, None)


def test_refresh_applies_pending_changes_and_matches_full_recomputation(
    spark, raw_dir_with, lake_dir
):
    raw_dir = raw_dir_with(**make_edge_case_tables())
    upsert_streamed_pupils(spark, raw_dir, lake_dir)
    changes_df = refresh_indicator_incrementally(spark, raw_dir, lake_dir)
    assert_matches_job_sql(changes_df, raw_dir, "refresh_indicator_incrementally")

    add_file(
        raw_dir, "alunos_streaming", make_edge_case_tables(seed=2)["alunos_streaming"]
    )
    assert not refresh_indicator_incrementally(spark, raw_dir, lake_dir).isEmpty()
    lake = Lake(spark, raw_dir, lake_dir)
    pupils = get_current_pupils(lake)
    assert pupils.read().groupBy(*PUPIL_KEY).count().filter("count > 1").isEmpty()
    assert_same_rows(
        get_current_indicator(lake, pupils).read(),
        compute_municipal_indicator(pupils.read()),
    )
