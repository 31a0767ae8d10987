"""Pack document chunks into training sequences, minimising their number with a genetic algorithm.

Chunks are hash-partitioned into pools of a few thousand sequences, which are packed independently.
Each pool has the same length distribution as the corpus, so the overhead is about one sequence per
pool. Pools are optimised with an island model, using one Spark group per island. Between epochs, a
shuffle migrates each island's best packings to the next island in a ring topology.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartilha.llm import genetic
from cartilha.llm.corpus import nest_row, read_table, unnest_row
from cartilha.llm.tokens import tokenize_and_chunk
from cartilha.session import materialize, get_shuffle_partitions

PACKING_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "sizes": pa.list_(pa.int32()),
        "bins": pa.list_(pa.int32()),
        "cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search settings for each pool. The result is never worse than best-fit decreasing."""

    pool_sequences: int = 2048
    islands: int = 3
    population: int = 5
    elites: int = 1
    epochs: int = 3
    births_per_epoch: int = 40
    seed: int = 0


def pack_sequences(
    chunks: DataFrame, capacity: int = 2048, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence.

    Raises `ValueError` if any `length` is null or outside 1 to `capacity`. Chunks in a sequence are
    contiguous from offset 0. Duplicate rows are treated as separate chunks.
    """
    length = F.col("length")
    chunks_with_id = materialize(
        nest_row(chunks, id=F.monotonically_increasing_id(), length=length)
    )
    num_invalid, num_tokens = chunks_with_id.agg(
        F.count_if(length.isNull() | ~length.between(1, capacity)),
        F.sum(F.when(length < capacity, length)),
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")

    num_pools = math.ceil((num_tokens or 1) / (config.pool_sequences * capacity))
    pools = materialize(
        chunks_with_id.where(length < capacity)
        .groupBy(F.pmod(F.xxhash64("id"), F.lit(num_pools)).alias("pool"))
        .agg(F.sort_array(F.collect_list(F.struct("length", "id"))).alias("items"))
    )
    best_packings = _find_best_packings(pools, capacity, config)
    bin_window = Window.partitionBy("pool", "bins").orderBy("id")
    assignments = (
        pools.join(best_packings, "pool")
        .select("pool", F.inline(F.arrays_zip("items", "bins")))
        .select("pool", "bins", "items.*")
        .select(
            "id",
            F.first("id").over(bin_window).alias("sequence_id"),
            (F.sum(length).over(bin_window) - length).alias("offset"),
        )
    )
    # A sequence takes the id of its first chunk. Full-length chunks form their own sequences.
    return unnest_row(
        chunks_with_id.join(assignments, "id", "left"),
        sequence_id=F.coalesce("sequence_id", "id"),
        offset=F.coalesce("offset", F.lit(0)),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed chunks into one row per sequence, with their `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    return sequences.withColumns(
        {"offsets": F.col("parts.offset"), "ids": token_ids}
    ).drop("parts")


def _find_best_packings(
    pools: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return each pool's bin assignments (`bins`) from the lowest-cost packing across islands."""

    def make_epoch_fn(epoch: int):
        def evolve_island(group: pa.Table) -> pa.Table:
            pool, island = (group[name][0].as_py() for name in ("pool", "island"))
            sizes = group["sizes"][0].values.to_numpy().astype(np.int64)
            # Seed the RNG and sort the population so that task retries are deterministic.
            rng = np.random.default_rng([config.seed, pool, island, epoch])
            if epoch:
                previous_packings = (bins.values.to_numpy() for bins in group["bins"])
                population = sorted(previous_packings, key=np.ndarray.tobytes)
            else:
                population = genetic.initial_population(
                    sizes, capacity, config.population, rng
                )
            ranked = genetic.evolve(
                sizes, capacity, population, config.births_per_epoch, rng
            )
            destinations = (island, config.population), (
                (island + 1) % config.islands,
                config.elites,
            )
            rows = [
                {
                    "pool": pool,
                    "island": target,
                    "sizes": sizes,
                    "bins": bins,
                    "cost": cost,
                }
                for target, count in destinations
                for cost, bins in ranked[:count]
            ]
            return pa.Table.from_pylist(rows, PACKING_SCHEMA)

        return evolve_island

    packings = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("items.length").cast("array<int>").alias("sizes"),
    )
    for epoch in range(config.epochs):
        # Islands are small but CPU-intensive, so AQE must not coalesce their partitions.
        repartitioned = packings.repartition(
            get_shuffle_partitions(pools.sparkSession), "pool", "island"
        )
        islands = repartitioned.groupBy("pool", "island")
        packings = islands.applyInArrow(
            make_epoch_fn(epoch), from_arrow_schema(PACKING_SCHEMA)
        )
    return packings.groupBy("pool").agg(
        F.min(F.struct("cost", "bins"))["bins"].alias("bins")
    )


def packing_report(
    spark: SparkSession, data_dir: str, *, capacity: int = 2048
) -> DataFrame:
    """Tokenize and pack all documents, reporting each chunk's position and token id checksum."""
    chunks = tokenize_and_chunk(read_table(spark, data_dir, "documents"), capacity)
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
