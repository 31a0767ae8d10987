"""Test that shards contain each row exactly once and match a reference Fisher-Yates shuffle."""

import random
import zlib
from collections import Counter
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartilha.llm.sharding import (
    fisher_yates,
    jump_consistent_hash,
    shard_report,
    with_slots,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_sorted_by_id,
    make_documents,
    make_prose,
    write_documents,
)

pytestmark = pytest.mark.side_by_side


def swapped(draws):
    items = list(range(len(draws)))
    for i in reversed(items.copy()):
        items[i], items[draws[i]] = items[draws[i]], items[i]
    return items


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_fisher_yates_matches_reference_and_covers_all_permutations(spark):
    rng = random.Random(0)
    exhaustive_draws = [
        list(draws) for draws in product(*(range(i + 1) for i in range(5)))
    ]
    draws = [*exhaustive_draws, [], [0], [rng.randint(0, i) for i in range(5000)]]
    draws_df = spark.createDataFrame(
        pa.table({"draws": pa.array(draws, pa.list_(pa.int32()))})
    )
    actual = [
        order for (order,) in draws_df.select(fisher_yates(F.col("draws"))).collect()
    ]
    assert actual == list(map(swapped, draws))
    assert set(map(tuple, actual[: len(exhaustive_draws)])) == set(
        permutations(range(5))
    )


def test_jump_hash_is_uniform_and_remaps_keys_only_to_new_shard(spark):
    shards = [
        jump_consistent_hash(F.col("id"), count).alias(f"of_{count}")
        for count in (1, 8, 9)
    ]
    shard_of_1, shard_of_8, shard_of_9 = (
        spark.range(20_000).select(shards).toPandas().to_numpy().T
    )
    assert not shard_of_1.any() and set(shard_of_9[shard_of_9 != shard_of_8]) == {8}
    assert np.bincount(shard_of_9) == pytest.approx([20_000 / 9] * 9, rel=0.08)


def test_texts_round_trip_through_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(0, 300_000),
        *(make_prose(seed, 20) for seed in range(100)),
    ]
    rows = collect_sorted_by_id(shard_report(spark, write_documents(tmp_path, texts)))
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:3] for row in rows] == [
        (len(data) + 1, zlib.crc32(data)) for data in encoded
    ]
    assert_contiguous_slots(rows)


def test_shuffle_order_depends_on_seed_not_input_partitioning(spark, lake_dir):
    docs = make_documents(spark, ["text"] * 600)

    def write_and_get_slots(name, df, seed):
        sharded_df = write_shards(
            df, f"{lake_dir}/{name}", 1, seed, bucket_bytes=10_000
        )
        return [row.slot for row in collect_sorted_by_id(with_slots(sharded_df))]

    baseline = write_and_get_slots("first", docs, 1)
    assert write_and_get_slots("again", docs.repartition(5), 1) == baseline
    assert (
        abs(
            np.corrcoef([baseline, write_and_get_slots("other", docs, 2), range(600)])[
                0, 1:
            ]
        ).max()
        < 0.15
    )


def test_duplicate_rows_are_distributed_across_buckets(spark, lake_dir):
    docs = make_documents(spark, ["same"] * 900, ids=[None] * 600 + list(range(300)))
    rows = assert_columns_preserved(
        with_slots(write_shards(docs, lake_dir, 3, bucket_bytes=5000))
    )
    assert (
        len(rows) == 900 and len({row.shard for row in rows if row.doc_id is None}) == 1
    )
    assert max(Counter((row.shard, row.bucket) for row in rows).values()) < 90
    assert_contiguous_slots(rows)


def test_hot_key_increases_bucket_count_not_bucket_size(spark, lake_dir):
    docs = make_documents(spark, ["same"] * 900, ids=[7] * 300 + list(range(600)))
    sharded_df = write_shards(docs, lake_dir, 40, bucket_bytes=5000)
    rows = assert_columns_preserved(with_slots(sharded_df, run_buckets=3))
    assert max(Counter((row.shard, row.bucket) for row in rows).values()) < 50
    assert_contiguous_slots(rows)
    rows_in_file_order = sorted(
        rows, key=lambda row: (row.shard, row.bucket, row.place)
    )
    assert rows_in_file_order == sorted(rows, key=lambda row: (row.shard, row.slot))
