"""Separate rows with unique keys from duplicate candidates, without shuffling the rows."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A Bloom filter of at most 2**20 words. The high bits of a hash select a word, and the low bits
# select four bits within it.
_BLOOM_WORD_SQL = "shiftrightunsigned(_hash, 44)"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12, 18)
)

# Hashes are shuffled as arrays, one per hash range and run of Arrow batches.
_RANGE_BITS = 10
_BATCHES_PER_RUN = 100


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with definitely unique keys and duplicate candidates. Null keys compare equal.

    Only key hashes are shuffled. Duplicate hashes are broadcast as a bounded-size Bloom filter, so
    the only errors are false positives: a unique row may become a candidate, and most do once tens
    of millions of keys are duplicated. `df` is scanned three times, so it should be a stored table.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    by_word = _find_duplicate_hashes(hashed.select("_hash")).groupBy(
        F.expr(f"{_BLOOM_WORD_SQL} AS _word")
    )
    bloom_filter = F.broadcast(
        by_word.agg(F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS _bits"))
    )
    might_contain = F.expr(
        f"{_BLOOM_WORD_SQL} = _word AND (({_BLOOM_MASK_SQL}) & ~_bits) = 0"
    )
    unique_df, candidates_df = (
        hashed.join(bloom_filter, might_contain, how).drop("_hash")
        for how in ("anti", "semi")
    )
    return unique_df, candidates_df


def _find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return hashes that occur more than once. Each run shuffles at most two copies of a hot hash."""

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in batched(batches, _BATCHES_PER_RUN):
            values = np.sort(
                np.concatenate([batch["_hash"].to_numpy() for batch in run])
            )
            values = np.append(values[:2], values[2:][values[2:] != values[:-2]])
            ranges, starts = np.unique(values >> (64 - _RANGE_BITS), return_index=True)
            arrays = pa.ListArray.from_arrays(np.append(starts, len(values)), values)
            yield pa.record_batch({"range": ranges, "hashes": arrays})

    def find_duplicates(table: pa.Table) -> pa.Table:
        values = np.sort(table["hashes"].combine_chunks().flatten().to_numpy())
        return pa.table({"_hash": np.unique(values[1:][values[1:] == values[:-1]])})

    packed_hashes = hashes.mapInArrow(
        pack_by_range, "range bigint, hashes array<bigint>"
    )
    return packed_hashes.groupBy("range").applyInArrow(find_duplicates, "_hash bigint")
