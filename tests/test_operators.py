"""Compare generic operators with their plain equivalents on skewed data (one key in 1/3 of rows)."""

import pytest
from pyspark.sql import functions as F

from cartilha.operators.joins import (
    skew_join_details,
    can_broadcast,
    skew_join_dimension,
    null_safe_join,
    prune_partitions,
)
from cartilha.operators.ranking import (
    deduplicate_mostly_unique,
    deduplicate_by_key,
    deduplicate_with_aggregates,
    top_n_per_key,
)
from cartilha.operators.repeats import split_duplicate_candidates
from cartilha.operators.reshape import create_literal_df
from tests.comparison import assert_same_rows, get_query_plan, to_sorted_tuples

NUM_ROWS = 6000


@pytest.fixture
def facts(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 500 END AS k"
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(key_expr, "id")


@pytest.fixture
def dimension(spark):
    return spark.range(-1, 400).selectExpr("nullif(id, -1) AS k", "id * 2 AS attribute")


@pytest.fixture
def sixteen_tasks(spark):
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_dimension_join_matches_plain_join_and_splits_hot_key(
    facts, dimension, sixteen_tasks, how
):
    plain_df = facts.join(dimension, "k", how)
    salted_df = skew_join_dimension(facts, dimension, ["k"], how)
    assert_same_rows(salted_df, plain_df)
    assert largest_task_share(salted_df) < 0.2 < 0.33 < largest_task_share(plain_df)


def test_salted_dimension_join_matches_nulls_despite_inaccurate_key_counts(
    facts, dimension, sixteen_tasks
):
    inaccurate_keys_df = facts.selectExpr("nullif(id % 3, 0) AS k")
    salted_df = skew_join_dimension(
        facts, dimension, ["k"], match_nulls=True, census=inaccurate_keys_df
    )
    assert_same_rows(salted_df, null_safe_join(facts, dimension, ["k"], "left"))


def test_salted_details_join_matches_plain_join_and_splits_hot_key(
    spark, facts, sixteen_tasks
):
    parents_df = spark.range(-1, 600).selectExpr("nullif(id, -1) AS k")
    salted_df = skew_join_details(parents_df, facts, ["k"])
    assert_same_rows(salted_df, parents_df.join(facts, "k", "left"))
    assert largest_task_share(salted_df) < 0.2


def test_broadcasts_only_within_size_threshold(spark, facts, dimension):
    assert can_broadcast(dimension) and not can_broadcast(spark.range(10**9))
    plan = get_query_plan(skew_join_dimension(facts, dimension, ["k"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_prune_partitions_keeps_null_partition_only_if_requested(spark, dimension):
    def get_retained_keys(*values):
        partitions_df = create_literal_df(
            spark, [(value,) for value in values], "k bigint"
        )
        return {
            row.k for row in prune_partitions(dimension, partitions_df, "k").collect()
        }

    assert (
        get_retained_keys(1, 2),
        get_retained_keys(None, 3),
        get_retained_keys(),
    ) == ({1, 2}, {None, 3}, set())


def test_deduplicate_with_aggregates_matches_deduplicate_by_key(facts):
    df = facts.selectExpr(
        "k", "nullif(id % 7, 6) * 1D AS score", "nullif(id % 11, 0) AS tie"
    )
    deduplicated_df = deduplicate_by_key(df, ["k"], ["score"], ["tie"])
    aggregated_df = deduplicate_with_aggregates(
        df, ["k"], "score", ["tie"], [F.count("*").alias("size")]
    )
    assert_same_rows(aggregated_df.drop("size"), deduplicated_df)
    assert to_sorted_tuples(aggregated_df.filter("k = 0")) == [(0, 2008, 5.0, 1)]


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_detects_duplicates_across_partitions_and_batches(
    spark, sixteen_tasks, batch_rows
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 5700 END AS k"
    df = spark.range(NUM_ROWS, numPartitions=4).selectExpr(key_expr, "id")
    unique_df, candidates_df = split_duplicate_candidates(df, ["k"])
    expected_unique_df = df.filter("k BETWEEN 300 AND 5699")
    assert_same_rows(unique_df, expected_unique_df)
    assert_same_rows(candidates_df, df.exceptAll(expected_unique_df))
    assert_same_rows(
        deduplicate_mostly_unique(df, ["k"], ["id"]),
        deduplicate_by_key(df, ["k"], ["id"]),
    )


def test_top_n_applies_partial_limit_before_shuffle(facts):
    top_df = top_n_per_key(facts, ["k"], 2, "position", ["id"])
    assert to_sorted_tuples(top_df.filter("k = 0")) == [(0, 5994, 2), (0, 5997, 1)]
    plan = get_query_plan(top_df)
    assert plan.index("Exchange") < plan.index("Partial")
