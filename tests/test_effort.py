"""Tests that large tables are processed without a full shuffle or buffering rows in tasks."""

import pytest

from cartilha.plans.bronze.catalog import bronze_register_tables
from cartilha.plans.bronze.ingest import bronze_batch_ingest
from cartilha.plans.silver.pupils import silver_pupils
from tests.comparison import assert_matches_job_sql
from tests.effort import collect_stage_metrics
from tests.tables import make_pupil, make_submission

NUM_PUPILS = 2000
PUPILS = [make_pupil(str(i), ano=2023 + i % 3) for i in range(NUM_PUPILS)]


@pytest.fixture
def no_table_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)


def test_only_duplicate_pupils_are_shuffled(spark, raw_dir_with, no_table_is_small):
    raw_dir = raw_dir_with(
        alunos=[*PUPILS, make_pupil("1", "800"), *[make_pupil(None)] * NUM_PUPILS]
    )
    metrics = collect_stage_metrics(spark, lambda: silver_pupils(spark, raw_dir))
    assert metrics.written_rows == NUM_PUPILS + 1
    assert metrics.shuffled_rows < NUM_PUPILS / 2


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_silver_pupils_match_reference_sql_without_auto_broadcast(
    spark, raw_dirs, no_table_is_small, tables
):
    assert_matches_job_sql(
        silver_pupils(spark, raw_dirs[tables]), raw_dirs[tables], "silver_pupils"
    )


@pytest.mark.parametrize("keep_history", ["false", "true"])
def test_ingest_writes_year_partitions_without_buffering(
    spark, raw_dir_with, tmp_path, keep_history
):
    raw_dir = raw_dir_with(alunos=PUPILS)
    registry = tmp_path / "registry.toml"
    registry.write_text(
        f'[sources.alunos]\npartition_column="ano"\nkeep_history={keep_history}'
    )
    metrics = collect_stage_metrics(
        spark, lambda: bronze_batch_ingest(spark, raw_dir, registry=str(registry))
    )
    assert (metrics.written_rows, metrics.writing_memory) == (NUM_PUPILS, 0)


def test_registration_partitions_streamed_pupils_without_buffering(spark, raw_dir_with):
    raw_dir = raw_dir_with(
        alunos_streaming=[make_submission(ano=year) for year in (2025, 2024, 2025)]
    )
    metrics = collect_stage_metrics(
        spark, lambda: bronze_register_tables(spark, raw_dir, database="passing")
    )
    assert (metrics.written_rows, metrics.writing_memory) == (3, 0)


def test_ingest_runs_multiple_tasks_per_core(spark, raw_dir_with, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    registry = tmp_path / "registry.toml"
    registry.write_text("[sources.alunos]")
    pupils_df = spark.read.parquet(f"{raw_dir_with(alunos=PUPILS)}/alunos.parquet")
    pupils_df.repartition(6 * cores).write.parquet(f"{tmp_path}/alunos")
    summary_df = bronze_batch_ingest(
        spark, str(tmp_path), f"{tmp_path}/lake", registry=str(registry)
    )
    assert sum(row.row_count for row in summary_df.collect()) == NUM_PUPILS
    assert len(list(tmp_path.glob("lake/bronze/alunos/*.parquet"))) == 3 * cores
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
