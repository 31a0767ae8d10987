"""Tests that an existing lake matches a freshly built one after its source data changes."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartilha.plans.bronze.catalog import bronze_register_tables
from cartilha.plans.gold.build import BUILD_ORDER
from cartilha.plans.gold.catalog import register_derived_tables
from cartilha.plans.incremental.upsert import get_current_pupils, upsert_streamed_pupils
from cartilha.plans.refresh import end_to_end_refresh
from cartilha.plans.releases import indicator_beside_published, refresh_and_compare
from cartilha.plans.silver.consolidated import CONSOLIDATED
from cartilha.plans.silver.indicator import INDICATOR, silver_indicator
from cartilha.plans.silver.pupils import PUPILS, silver_pupils
from cartilha.sources.lake import Lake
from cartilha.streaming.hybrid import hybrid_indicator_refresh
from cartilha.streaming.progress import stream_collection_progress
from tests.comparison import assert_matches_job_sql, assert_same_rows, to_sorted_tuples
from tests.tables import (
    OTHER_TOWN,
    TOWN,
    add_file,
    make_message,
    make_pupil,
    make_target_report,
    make_submission,
)

pytestmark = pytest.mark.side_by_side

NUMERIC_VALUES = {
    "serie": 2,
    "rede": 3.0,
    "presenca": 1,
    "proficiencia": 750.0,
    "peso_aluno": 1.5,
}


def overwrite_raw_table(raw_dir, table, rows):
    """Overwrite a single-file raw table with the given rows, keeping the file name."""
    add_file(raw_dir, table, rows)
    table_dir = Path(raw_dir, f"{table}.parquet")
    (table_dir / "1.parquet").replace(table_dir / "0.parquet")


def test_registered_tables_match_fresh_lake_after_new_release(
    spark, raw_dir_with, lake_dir
):
    targets = dict.fromkeys(range(2024, 2028), 60.0)
    raw_dir = raw_dir_with(
        alunos=[
            make_pupil(),
            make_pupil(ano=2026),
            make_pupil(ano=2027),
            make_pupil(ano=None),
        ],
        meta_alfabetizacao_municipio=[make_target_report(2023, "Municipal", targets)],
    )
    end_to_end_refresh(spark, raw_dir, lake_dir)
    bronze_register_tables(
        spark, f"{lake_dir}/bronze", lake_dir, database="used_bronze"
    )
    register_derived_tables(spark, f"{lake_dir}/bronze", lake_dir, prefix="used_")
    catalog_names = {
        table: f"used_{table.layer}.{table.name}" for table in (PUPILS, CONSOLIDATED)
    }
    catalog_names |= {table: f"used_gold.{table.name}" for table in BUILD_ORDER}
    for name in ("used_bronze.alunos", *catalog_names.values()):
        spark.table(name).count()

    overwrite_raw_table(
        raw_dir,
        "alunos",
        [make_pupil("1", "700"), make_pupil(ano=2025), make_pupil(ano=2027)],
    )
    assert to_sorted_tuples(
        refresh_and_compare(spark, raw_dir, lake_dir, prefix="used_")
    ) == [
        (2024, TOWN, "revised", 100.0, 0.0, 60.0, 60.0, True, False),
        (2025, TOWN, "added", None, 100.0, None, 60.0, None, True),
        (2026, TOWN, "removed", 100.0, None, 60.0, None, True, None),
    ]
    fresh_lake = Lake(spark, raw_dir)
    raw_df = fresh_lake.raw("alunos")
    assert_same_rows(spark.table("used_bronze.alunos").select(raw_df.columns), raw_df)
    for table, name in catalog_names.items():
        assert_same_rows(spark.table(name).select(table.columns), fresh_lake.get(table))


def test_stored_table_is_invalidated_only_when_its_source_changes(
    spark, raw_dir_with, lake_dir
):
    raw_dir = raw_dir_with(alunos=[make_pupil("1", "700")])
    silver_pupils(spark, raw_dir, lake_dir)
    silver_indicator(spark, raw_dir, lake_dir)
    add_file(raw_dir, "uf", [{"ano": 2024}])
    assert Lake(spark, raw_dir, lake_dir).holds(INDICATOR)
    overwrite_raw_table(raw_dir, "alunos", [make_pupil("1", "800")])
    assert not Lake(spark, raw_dir, lake_dir).holds(INDICATOR)
    assert (
        silver_indicator(spark, raw_dir, lake_dir).first().indicador_alfabetizacao
        == 100
    )


def test_upserts_submissions_into_latest_batch_pupils(spark, raw_dir_with, lake_dir):
    raw_dir = raw_dir_with(
        alunos=[make_pupil("1", "700")], alunos_streaming=[make_submission("1", "710")]
    )
    upsert_streamed_pupils(spark, raw_dir, lake_dir)
    add_file(raw_dir, "alunos", [make_pupil("2", "800")])
    add_file(raw_dir, "alunos_streaming", [make_submission("2", "600")])
    changes_df = upsert_streamed_pupils(spark, raw_dir, lake_dir)
    assert_matches_job_sql(changes_df, raw_dir, "upsert_streamed_pupils")
    stored_df = get_current_pupils(Lake(spark, raw_dir, lake_dir)).read()
    assert to_sorted_tuples(stored_df.select("id_aluno", "proficiencia")) == [
        ("1", 710.0),
        ("2", 800.0),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (hybrid_indicator_refresh, "alunos_streaming"),
        (stream_collection_progress, "alunos"),
    ],
)
def test_overwritten_source_file_replaces_its_previous_rows(
    spark, raw_dir_with, lake_dir, job, table
):
    raw_dir = raw_dir_with(
        alunos=[make_pupil("1")],
        alunos_streaming=[
            make_submission("1"),
            make_submission("2"),
            make_submission("3", ano=2025),
        ],
        mensagens_alunos=[make_message(1, make_submission("4"))],
    )
    job(spark, raw_dir, lake_dir)
    overwrite_raw_table(
        raw_dir,
        table,
        [make_submission("2", id_municipio=OTHER_TOWN), make_submission("5")],
    )
    for _ in range(2):
        assert_matches_job_sql(job(spark, raw_dir, lake_dir), raw_dir, job.__name__)


def test_numeric_sources_are_registered_in_place_and_cleaned_like_string_sources(
    spark, raw_dir_with, tmp_path, lake_dir
):
    def write_year_partition(table, year, row):
        partition_dir = tmp_path / "foreign" / table / f"ano={year}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist([row | {"ano": 1999}]), partition_dir / "rows.parquet"
        )

    write_year_partition("alunos", 2024, make_pupil(**NUMERIC_VALUES))
    write_year_partition(
        "municipio", 2024, {"id_municipio": TOWN, "rede": 3, "taxa_alfabetizacao": 61.5}
    )
    external_dir = str(tmp_path / "foreign")
    bronze_register_tables(
        spark, external_dir, lake_dir, database="theirs", in_place=True
    ).collect()
    write_year_partition("alunos", 2025, make_pupil(**NUMERIC_VALUES))
    assert to_sorted_tuples(spark.table("theirs.alunos").select("ano")) == [
        (2024,),
        (2025,),
    ]
    assert to_sorted_tuples(
        indicator_beside_published(spark, "catalog:theirs", lake_dir)
    ) == [
        (2024, TOWN, "3", 1, 100.0, 61.5),
        (2025, TOWN, "3", 1, 100.0, None),
    ]
    string_typed_dir = raw_dir_with(
        alunos=[make_pupil(ano=year, peso_aluno="1.5") for year in (2024, 2025)]
    )
    assert_same_rows(
        silver_pupils(spark, external_dir), silver_pupils(spark, string_typed_dir)
    )
    assert not Path(lake_dir, "bronze").exists()
