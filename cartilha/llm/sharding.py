"""Build training shards with a two-pass external shuffle, using built-in expressions only.

The first pass distributes records into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. A shard is the concatenation of its buckets,
which gives a uniformly random permutation without sorting or loading a whole shard.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.llm.corpus import null_to_empty, nest_row, read_table, unnest_row
from cartilha.llm.expressions import let
from cartilha.session import materialize, new_scratch_path

# Estimated memory usage per record, excluding its text.
RECORD_OVERHEAD_BYTES = 200

# Jump hashing and swap tracing both take about ln(n) iterations for n shards or records. Even at
# n = 10^9, the probability of exceeding this limit is below 10^-27.
MAX_JUMPS = 96


def jump_consistent_hash(key: Column, shards: int) -> Column:
    """Assign a key to a shard. When a shard is added, the key either stays or moves to it."""

    def jump(shard: Column, _: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 1) / float(
            1 << 53
        )
        target = (shard + 1) / uniform
        return F.when(target < shards, target.cast("int")).otherwise(shard)

    return F.aggregate(
        F.array_repeat(F.lit(0), min(shards - 1, MAX_JUMPS)), F.lit(0), jump
    )


def fisher_yates(swap_targets: Column) -> Column:
    """Permute 0..n-1 by swapping positions i and `swap_targets[i] <= i`, for i from n-1 to 0.

    Swapping in an immutable array would copy it n times, so the swaps are traced backwards
    instead. Position i receives the value held at `swap_targets[i]` at step i. That is the original
    item, unless an earlier step j had the same target and moved the value at position j there.
    That value is in turn item j, unless an even earlier step targeted position j, and so on.
    """

    def build_access(position: Column, step: Column, is_target: bool) -> Column:
        return F.struct(
            position.alias("place"),
            step.alias("turn"),
            F.lit(not is_target).alias("own"),
        )

    def find_previous_steps(accesses: Column) -> Column:
        """For each step's target, then each step's own position, find the last step to target it."""

        def link_to_previous(access: Column, index: Column) -> Column:
            prev_access = F.get(accesses, index + 1)
            prev_step = F.when(
                prev_access["place"] == access["place"], prev_access["turn"]
            )
            return F.struct(access["own"], access["turn"], prev_step.alias("earlier"))

        return F.sort_array(F.transform(accesses, link_to_previous))["earlier"]

    def trace_swaps(targets: Column, prev_steps: Column) -> Column:
        def follow_link(step: Column, _: Column) -> Column:
            return F.nvl(prev_steps[F.size(targets) + step], step)

        def resolve_source_index(position: Column, step: Column) -> Column:
            source_index = F.aggregate(
                F.array_repeat(F.lit(0), MAX_JUMPS), prev_steps[step], follow_link
            )
            return F.when(prev_steps[step].isNull(), position).otherwise(source_index)

        return F.transform(targets, resolve_source_index)

    def shuffle(targets: Column) -> Column:
        accesses = F.concat(
            F.transform(
                targets,
                lambda position, step: build_access(position, step, is_target=True),
            ),
            F.transform(
                targets, lambda _, step: build_access(step, step, is_target=False)
            ),
        )
        return let(
            let(F.sort_array(accesses), find_previous_steps),
            lambda steps: trace_swaps(targets, steps),
        )

    return let(swap_targets, shuffle)


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = 1 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write shuffled documents to new `output_dir/shard=N` partitions and read them back.

    Each document is stored with its `bucket` and its position in that bucket, `place`. The shard
    depends only on the key and the shard count; null is treated like any other key. The order
    depends on the rows and the seed, not on input partitioning, except for rows with duplicate
    keys. No rows are dropped: a text larger than `bucket_bytes` just produces a larger bucket.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    bucket_counts = _bucket_counts(docs, shards, bucket_bytes, key, text)
    sharded_df = _with_shuffle_keys(docs, key, seed).withColumn(
        "shard", jump_consistent_hash(F.col("key"), shards)
    )
    bucketed_df = sharded_df.select(
        "shard",
        F.pmod("lot", bucket_counts[F.col("shard")]).alias("bucket"),
        F.struct("lot", "row").alias("record"),
    )
    grouped_df = (
        bucketed_df.repartition("shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.collect_list("record").alias("records"))
    )
    shuffled_df = grouped_df.select(
        "shard",
        "bucket",
        F.posexplode(_shuffle_bucket(F.col("records"), seed)).alias("place", "row"),
    )
    output_df = unnest_row(shuffled_df, "bucket", "place", "shard")
    sorted_df = output_df.sortWithinPartitions("shard", "bucket", "place")
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(output_df.schema).parquet(output_dir)


def with_slots(sharded_df: DataFrame, run_buckets: int = 1 << 16) -> DataFrame:
    """Add `slot`, each record's contiguous zero-based position in its shard.

    The input must contain complete shards. Offsets use a two-level prefix sum, first within runs
    of `run_buckets` buckets and then across run totals, so no task needs all of a shard's buckets.
    """

    def count_preceding_rows(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    run_index = F.floor(F.col("bucket") / run_buckets)
    bucket_sizes_df = materialize(
        sharded_df.groupBy("shard", "bucket").count()
    ).withColumn("run", run_index)
    run_totals_df = bucket_sizes_df.groupBy("shard", "run").agg(
        F.sum("count").alias("count")
    )
    run_offsets_df = run_totals_df.select(
        "shard", "run", count_preceding_rows("run", "shard").alias("start")
    )
    bucket_offset = (
        F.col("start") + count_preceding_rows("bucket", "shard", "run")
    ).alias("first")
    bucket_offsets_df = bucket_sizes_df.join(run_offsets_df, ["shard", "run"]).select(
        "shard", "bucket", bucket_offset
    )
    nested_df = nest_row(sharded_df, shard=F.col("shard"), bucket=F.col("bucket"))
    joined_df = nested_df.join(materialize(bucket_offsets_df), ["shard", "bucket"])
    return unnest_row(joined_df, slot=F.col("first") + F.col("row.place"))


def _bucket_counts(
    docs: DataFrame, shards: int, bucket_bytes: int, key: str, text: str
) -> Column:
    """Return the bucket count per shard. Shards with hot keys get more buckets, not larger ones."""
    record_bytes = (
        F.octet_length(null_to_empty(text)).cast("long") + RECORD_OVERHEAD_BYTES
    )
    sizes_df = docs.select(
        jump_consistent_hash(F.col(key), shards).alias("shard"),
        record_bytes.alias("size"),
    )
    shard_bytes = dict(sizes_df.groupBy("shard").sum("size").collect())
    counts = [
        math.ceil(shard_bytes.get(shard, 1) / bucket_bytes) for shard in range(shards)
    ]
    return F.from_json(F.lit(json.dumps(counts)), "array<long>")


def _with_shuffle_keys(docs: DataFrame, key: str, seed: int) -> DataFrame:
    """Add a seeded per-row shuffle key, so even identical rows are spread across buckets.

    Rows with duplicate keys are numbered within their input partition. This avoids sending them
    all to one task, and a retried task produces the same numbering regardless of read order.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    duplicate_keys_df = materialize(
        docs.groupBy(key_hash.alias("tag")).count().filter("count > 1").select("tag")
    )
    nested_df = nest_row(docs, key=F.col(key), tag=key_hash)
    unique_df = nested_df.join(duplicate_keys_df, "tag", "left_anti").select(
        "row", "key", F.col("tag").alias("lot")
    )
    duplicates_df = (
        nested_df.withColumn("part", F.spark_partition_id())
        .join(duplicate_keys_df, "tag", "left_semi")
        .withColumn("content", F.xxhash64(F.to_json("row")))
    )
    copy_number = F.row_number().over(
        Window.partitionBy("content", "part").orderBy("tag")
    )
    shuffle_key = F.xxhash64("tag", "content", "part", copy_number)
    return unique_df.union(duplicates_df.select("row", "key", shuffle_key))


def _shuffle_bucket(records: Column, seed: int) -> Column:
    """Shuffle a bucket's rows, sorting by shuffle key first so the result is deterministic."""
    shuffle_keys = F.transform(
        records, lambda record, index: F.struct(record["lot"], index.alias("at"))
    )

    def pick_swap_target(_: Column, step: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "shard", "bucket", step), step + 1).cast(
            "int"
        )

    permutation = fisher_yates(F.transform(records, pick_swap_target))
    return let(
        F.sort_array(shuffle_keys)["at"],
        lambda sorted_indices: F.transform(
            permutation, lambda index: records[sorted_indices[index]]["row"]
        ),
    )


def shard_report(spark: SparkSession, data_dir: str, *, shards: int = 8) -> DataFrame:
    """Write shuffled shards and report each document's position and its shard if one is added."""
    docs = read_table(spark, data_dir, "documents")
    sharded_df = write_shards(docs, new_scratch_path(spark), shards)
    text_bytes = null_to_empty("text").cast("binary")
    digests = {
        "size": F.length(text_bytes).cast("long") + 1,
        "text_crc32": F.crc32(text_bytes),
    }
    return with_slots(sharded_df.withColumns(digests).drop("text")).select(
        "doc_id",
        *digests,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_consistent_hash(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
