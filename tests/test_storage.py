"""Tests for lake storage, the change log and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from cartilha.operators.reshape import create_literal_df
from cartilha.session import (
    default_settings,
    in_own_session,
    materialize,
    get_checkpoint_dir,
)
from cartilha.sources import files
from cartilha.sources.changelog import DELETED, INSERTED, UPDATED, ChangeLog
from cartilha.sources.lake import Lake, Table
from tests.comparison import to_sorted_tuples

pytestmark = pytest.mark.side_by_side

SCHEMA = "k string, v bigint"

HISTORY = [
    [("a", 1, INSERTED), ("b", 1, INSERTED), (None, 1, INSERTED)],
    [("a", 2, UPDATED), (None, 2, UPDATED)],
    [("b", None, DELETED), ("c", 3, INSERTED)],
    [],
    [("b", 5, INSERTED), (None, None, DELETED)],
    [("a", 6, UPDATED)],
]


def changes(spark, rows):
    return create_literal_df(spark, rows, f"{SCHEMA}, change_type string")


@pytest.mark.parametrize("compact_every", [2, 50])
def test_change_log_matches_expected_snapshot_at_every_version(
    spark, lake_dir, compact_every
):
    log = ChangeLog(spark, lake_dir, SCHEMA, ["k"], compact_every=compact_every)
    assert log.latest() is None and log.read().collect() == []
    for version, rows in enumerate(HISTORY):
        log.commit(version, changes(spark, rows))
    expected = {}
    for version, rows in enumerate(HISTORY):
        previous_values = {
            key: expected.pop(key)
            for key, _, change_type in rows
            if change_type != INSERTED
        }
        expected |= {
            key: value for key, value, change_type in rows if change_type != DELETED
        }
        assert (
            dict(log.matching(changes(spark, rows), version).collect())
            == previous_values
        )
        assert to_sorted_tuples(log.read(before=version + 1)) == to_sorted_tuples(
            expected.items()
        )


def test_change_log_commit_is_atomic_and_idempotent(spark, lake_dir):
    log = ChangeLog(spark, lake_dir, SCHEMA, ["k"], compact_every=1)
    log.start_with(create_literal_df(spark, [("a", 1)], SCHEMA))
    update_df = changes(spark, [("a", 2, UPDATED)])
    with pytest.raises(SparkRuntimeException):
        log.commit(1, update_df.withColumn("v", F.raise_error("k").cast("bigint")))
    assert (log.latest(), to_sorted_tuples(log.read())) == (0, [("a", 1)])
    for _ in range(2):
        log.commit(1, update_df)
    with pytest.raises(ValueError, match="is past version 0"):
        log.commit(0, update_df)
    assert (log.latest(), to_sorted_tuples(log.read())) == (1, [("a", 2)])


def test_lake_recomputes_table_until_stored_and_preserves_it_on_failed_rebuild(
    spark, lake_dir
):
    values = iter(["1", "2", "raise_error('stopped')", "4"])
    table = Table(
        "silver",
        "t",
        "v bigint",
        lambda _: spark.sql(f"SELECT bigint({next(values)}) AS v"),
    )
    lake = Lake(spark, "unused", lake_dir)
    assert to_sorted_tuples(lake.get(table)) == [(1,)] and not lake.holds(table)
    assert (
        to_sorted_tuples(lake.ensure(table))
        == to_sorted_tuples(lake.get(table))
        == [(2,)]
    )
    with pytest.raises(SparkRuntimeException):
        lake.rebuild(table)
    assert to_sorted_tuples(lake.ensure(table)) == [(2,)]
    assert to_sorted_tuples(lake.rebuild(table)) == [(4,)]


@pytest.mark.parametrize(("renames", "expected"), [(0, "old"), (1, "old"), (2, "new")])
def test_rebuild_interrupted_between_renames_leaves_complete_table(
    spark, lake_dir, monkeypatch, renames, expected
):
    def make_table(value):
        return Table(
            "silver", "t", "v string", lambda _: spark.sql(f"SELECT '{value}' AS v")
        )

    def move_or_fail(*args):
        if not remaining_moves:
            raise InterruptedError
        remaining_moves.pop()(*args)

    lake = Lake(spark, "unused", lake_dir)
    remaining_moves = [files.move] * renames
    lake.rebuild(make_table("old"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_fail)
        lake.rebuild(make_table("new"))
    assert to_sorted_tuples(lake.get(make_table("derived"))) == [(expected,)]


def test_append_is_idempotent_per_staging_dir(spark, lake_dir):
    df = create_literal_df(spark, [("a", 1), (None, 2)], SCHEMA)
    for staging in ("first", "first", "second"):
        files.append_exactly_once(
            df, f"{lake_dir}/table", f"{lake_dir}/{staging}", ["k"]
        )
    assert spark.read.parquet(f"{lake_dir}/table").count() == 4


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Lake(SimpleNamespace(conf={}, sparkContext=context), "sources", "lake")


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "77", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "3",
        )
    assert spark.conf.get(unset_key, None) is None


def test_isolated_session_inherits_config_without_modifying_parent(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    spark.conf.set(configured_key, "5")
    with in_own_session(spark.range(2), {configured_key: "77", unset_key: "3"}) as df:
        isolated_conf = df.sparkSession.conf
        assert (
            isolated_conf.get(configured_key),
            isolated_conf.get(unset_key),
            to_sorted_tuples(df),
        ) == ("5", "3", [(0,), (1,)])
        assert spark.conf.get(unset_key, None) is None


def test_write_preserves_rows_when_partitions_exceed_open_file_limit(spark, lake_dir):
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", f"id % {2 * files.MAX_OPEN_FILES} AS k"
    )
    table = Table(
        "silver", "t", "id bigint, k bigint", lambda _: df, partition_by=("k",)
    )
    assert to_sorted_tuples(
        Lake(spark, "unused", lake_dir).rebuild(table)
    ) == to_sorted_tuples(df)
