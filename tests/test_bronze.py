"""Tests that the bronze layer preserves every source row unchanged."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartilha.plans.bronze.catalog import bronze_register_tables
from cartilha.plans.bronze.ingest import bronze_batch_ingest, bronze_reload_year
from cartilha.sources.lake import Lake
from cartilha.sources.registry import load_active_sources
from tests.comparison import assert_same_rows, to_sorted_tuples
from tests.tables import TOWN, make_pupil, make_submission

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def pupils_only(tmp_path_factory):
    registry = tmp_path_factory.mktemp("registry") / "registry.toml"
    registry.write_text(
        '[sources.alunos]\npartition_column = "ano"\n[sources.uf]\nskip = true\n'
    )
    return str(registry)


def test_ingest_matches_sources_and_is_idempotent(spark, odd_dir, lake_dir):
    first_run = to_sorted_tuples(bronze_batch_ingest(spark, odd_dir, lake_dir))
    assert to_sorted_tuples(bronze_batch_ingest(spark, odd_dir, lake_dir)) == first_run
    source_lake = Lake(spark, odd_dir)
    bronze_lake = Lake(spark, f"{lake_dir}/bronze")
    for name in load_active_sources():
        assert_same_rows(bronze_lake.raw(name), source_lake.raw(name))
    assert Path(lake_dir, "bronze/alunos/ano=2024").is_dir()
    assert not list(Path(lake_dir, "bronze/diretorio_municipio").glob("ano=*"))


@pytest.mark.parametrize(
    ("keep_history", "years"), [("false", [2024]), ("true", [2023, 2024])]
)
def test_partition_missing_from_source_is_retained_only_with_keep_history(
    spark, raw_dir_with, tmp_path, lake_dir, keep_history, years
):
    registry = tmp_path / "registry.toml"
    registry.write_text(
        f'[sources.alunos]\npartition_column="ano"\nkeep_history={keep_history}'
    )
    for year in (2023, 2024):
        raw_dir = raw_dir_with(alunos=[make_pupil(ano=year)])
        summary_df = bronze_batch_ingest(
            spark, raw_dir, lake_dir, registry=str(registry)
        )
    assert to_sorted_tuples(summary_df) == [("alunos", year, 1, 11) for year in years]
    assert [table_dir.name for table_dir in Path(lake_dir, "bronze").iterdir()] == [
        "alunos"
    ]


@pytest.mark.parametrize(
    "fresh", [[make_pupil(), make_pupil("2", None)], []], ids=["rows", "no rows"]
)
def test_reload_overwrites_only_the_requested_year_partition(
    spark, raw_dir_with, lake_dir, pupils_only, fresh
):
    def get_other_partition_mtimes():
        files = Path(lake_dir, "bronze/alunos").glob("ano=*/*.parquet")
        return {
            file: file.stat().st_mtime_ns
            for file in files
            if file.parent.name != "ano=2024"
        }

    stale = [make_pupil(ano=2023), make_pupil(ano=None), *[make_pupil("9", None)] * 3]
    bronze_batch_ingest(
        spark, raw_dir_with(alunos=stale), lake_dir, registry=pupils_only
    )
    mtimes_before = get_other_partition_mtimes()
    raw_dir = raw_dir_with(alunos=[*fresh, make_pupil(ano=2025)])
    reloaded = [(2024, TOWN, 2, 1)] if fresh else []
    assert_same_rows(
        bronze_reload_year(spark, raw_dir, lake_dir, year=2024),
        [(2023, TOWN, 1, 1), *reloaded, (None, TOWN, 1, 1)],
    )
    assert len(mtimes_before) == 2 and get_other_partition_mtimes() == mtimes_before


def test_supports_partitioned_sources_schema_evolution_and_catalog_tables(
    spark, tmp_path, lake_dir
):
    for year, extra_columns in ((2023, {}), (2024, {"turno": "tarde"})):
        partition_dir = tmp_path / "alunos" / f"ano={year}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist([make_pupil(ano=year) | extra_columns]),
            partition_dir / "alunos.parquet",
        )
    spark.sql("SELECT 2024L AS ano, 'AC' AS sigla_uf").createOrReplaceTempView(
        "published_states"
    )
    registry = tmp_path / "registry.toml"
    registry.write_text(
        '[sources.alunos]\npartition_column = "ano"\n'
        '[sources.uf]\ntable = "published_states"\npartition_column = "absent"\n'
    )
    tables_df = bronze_register_tables(
        spark, str(tmp_path), lake_dir, database="mixed", registry=str(registry)
    )
    assert to_sorted_tuples(tables_df) == [
        ("alunos", True, 2, 2023, 2024),
        ("alunos_streaming", True, 0, None, None),
        ("uf", False, 1, 2024, 2024),
    ]
    shifts_df = spark.sql("SELECT ano, turno FROM mixed.alunos")
    assert to_sorted_tuples(shifts_df) == [(2023, None), (2024, "tarde")]


def test_ingest_rejects_same_source_and_destination(spark, lake_dir):
    with pytest.raises(ValueError, match="onto itself"):
        bronze_batch_ingest(spark, f"{lake_dir}/bronze", lake_dir)


def test_registration_creates_external_tables_and_is_idempotent(
    spark, raw_dir_with, lake_dir, pupils_only
):
    raw_dir = raw_dir_with(
        alunos=[make_pupil(), make_pupil(ano=None)],
        alunos_streaming=[make_submission()],
    )
    for _ in range(2):
        tables_df = bronze_register_tables(
            spark, raw_dir, lake_dir, database="landed", registry=pupils_only
        )
        assert to_sorted_tuples(tables_df) == [
            ("alunos", True, 2, 2024, 2024),
            ("alunos_streaming", True, 1, 2024, 2024),
        ]
    assert dict(spark.table("landed.alunos").dtypes)["ano"] == "bigint"
    spark.sql("DROP TABLE landed.alunos")
    assert Lake(spark, f"{lake_dir}/bronze").raw("alunos").count() == 2


def test_registration_never_drops_a_managed_table(
    spark, raw_dir_with, lake_dir, pupils_only
):
    spark.sql("CREATE DATABASE owned")
    spark.range(3).write.saveAsTable("owned.alunos")
    with pytest.raises(ValueError, match="not an external table"):
        bronze_register_tables(
            spark, raw_dir_with(), lake_dir, database="owned", registry=pupils_only
        )
    assert spark.table("owned.alunos").count() == 3
