"""Bootstrap resampling of sums over sampling units, computed in bounded-size blocks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.joins import null_safe_join


def bootstrap_sums(
    df: DataFrame,
    keys: Sequence[str],
    unit_col: str,
    group_size_col: str,
    measures: Sequence[str],
    num_replicates: int,
    seed: int,
    block_size: int = 1000,
) -> DataFrame:
    """Sum the measures per key and `replicate`, over a resample the same size as the key's group.

    `df` must have one row per key and `unit_col`, with the key's unit count in `group_size_col` and
    the measures as doubles. Units are sampled uniformly with replacement within each key.

    Units are hashed into blocks of about `block_size`. A key's blocks derive their draw counts
    from one multinomial, so the distribution is the same for any block size. The draws depend
    only on the seed and the data, and are unaffected by partitioning or task retries.
    """
    keys, measures = list(keys), list(measures)

    def resample(block: pa.Table) -> pa.Table:
        block = block.sort_by(unit_col)
        key_seed, size, end = (
            block[name][0].as_py() for name in ("_seed", group_size_col, "_end")
        )
        draws_below_start, draws_below_end = (
            _count_draws_below(limit, size, num_replicates, key_seed)
            for limit in (end - len(block), end)
        )
        rng = np.random.default_rng([key_seed, 1, end])
        draw_counts = rng.multinomial(
            draws_below_end - draws_below_start, np.full(len(block), 1 / len(block))
        )
        key_arrays = {key: pa.repeat(block[key][0], num_replicates) for key in keys}
        sums = {name: draw_counts @ block[name].to_numpy() for name in measures}
        return pa.table(
            key_arrays | sums | {"replicate": np.arange(num_replicates, dtype=np.int32)}
        )

    bucketed = df.select(
        *keys,
        unit_col,
        group_size_col,
        *measures,
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1).alias("_seed"),
        F.pmod(F.xxhash64(unit_col), F.ceil(F.col(group_size_col) / block_size)).alias(
            "_block"
        ),
    )
    block_keys = [*keys, "_block"]
    end_offset = F.sum(F.count("*")).over(Window.partitionBy(*keys).orderBy("_block"))
    with_offsets = null_safe_join(
        bucketed,
        bucketed.groupBy(*block_keys).agg(end_offset.alias("_end")),
        block_keys,
        "inner",
    )
    schema = df.select(
        *keys, *measures, F.lit(0).alias("replicate")
    ).schema.toNullable()
    block_sums = with_offsets.groupBy(*block_keys).applyInArrow(resample, schema)
    return block_sums.groupBy(*keys, "replicate").agg(
        *(F.sum(m).alias(m) for m in measures)
    )


def _count_draws_below(
    limit: int, size: int, num_replicates: int, seed: int
) -> np.ndarray:
    """Count how many of `size` draws from `range(size)` fall below `limit` in each replicate.

    Each range's draws are split between its halves by a binomial seeded with the range bounds, so
    all tasks compute the same splits without coordination.
    """
    low, high = 0, size
    draws_below = np.zeros(num_replicates, np.int64)
    draws_in_range = np.full(num_replicates, size)
    while low < limit < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, 0, low, high])
        left_draws = rng.binomial(draws_in_range, (middle - low) / (high - low))
        if limit < middle:
            high, draws_in_range = middle, left_draws
        else:
            low = middle
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_below + draws_in_range if limit == high else draws_below
