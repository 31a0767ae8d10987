"""Find unique windows among those that share a core substring by comparing the flanking bytes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.batches import (
    mix64,
    parent_indices,
    concat_ranges,
    get_bytes_and_offsets,
)
from cartilha.session import materialize

# Two odd multipliers, for two independent 64-bit hashes of every window.
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)

WINDOW_RUN_SCHEMA = (
    "stretch long, first int, stop int, size long, is_open boolean, high long, low long"
)


def find_unique_windows(suffixes: DataFrame) -> DataFrame:
    """Return the windows that occur only once, as start offset ranges: `stretch`, `first`, `stop`.

    See `Suffixes.flanked` for the input schema. Suffixes are sorted by core, so any core contained
    in a single batch is resolved locally. A core at a batch boundary may continue in another batch,
    as frequent cores do, so only the windows of those cores need a global aggregation.
    """
    sorted_suffixes = suffixes.sort("rank", "phrases", "stretch", "first")
    runs = materialize(sorted_suffixes.mapInArrow(_compare_windows, WINDOW_RUN_SCHEMA))
    range_cols = ["stretch", "first", "stop"]
    boundary_counts = (
        runs.filter("is_open")
        .groupBy("high", "low")
        .agg(
            F.sum("size").alias("size"),
            *(F.min(name).alias(name) for name in range_cols)
        )
    )
    return (
        runs.filter("NOT is_open")
        .select(range_cols)
        .union(boundary_counts.filter("size = 1").select(range_cols))
    )


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        is_group_start = ~_equals_previous_row(input_batch, "rank", "phrases")
        core_ids = np.cumsum(is_group_start) - 1
        is_boundary = (core_ids == 0) | (core_ids == core_ids[-1])
        # If all suffixes of a repeated core have the same flanks, all their windows are duplicates.
        duplicate_counts = np.bincount(
            core_ids,
            ~is_group_start & _equals_previous_row(input_batch, "lead", "flanks"),
        )
        needs_hashing = (
            is_boundary
            | (duplicate_counts < np.maximum(np.bincount(core_ids) - 1, 1))[core_ids]
        )
        batch, is_boundary = (
            input_batch.filter(needs_hashing),
            is_boundary[needs_hashing],
        )

        window_counts = batch["windows"].to_numpy()
        suffix_idx, shift = parent_indices(window_counts), concat_ranges(
            0, window_counts
        )
        high, low = (
            _window_hashes(batch, suffix_idx, shift, base) for base in HASH_BASES
        )
        order = np.argsort(high)
        hash_changed = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
        group_starts = np.flatnonzero(np.append(True, hash_changed))
        occurrences = np.zeros(len(order), np.int64)
        occurrences[order[group_starts]] = np.diff(group_starts, append=len(order))

        is_boundary = is_boundary[suffix_idx]
        is_unique = (occurrences == 1) & ~is_boundary
        extends_run = is_unique & np.append(False, is_unique[:-1]) & (shift > 0)
        should_emit = is_unique | (is_boundary & (occurrences > 0))
        run_starts = np.flatnonzero(should_emit & ~extends_run)
        run_ends = np.flatnonzero(should_emit & ~np.append(extends_run[1:], False))
        window_starts = (batch["first"].to_numpy()[suffix_idx] + shift).astype(np.int32)
        yield pa.record_batch(
            {
                "stretch": batch["stretch"].take(suffix_idx[run_starts]),
                "first": window_starts[run_starts],
                "stop": window_starts[run_ends] + 1,
                "size": occurrences[run_starts],
                "is_open": is_boundary[run_starts],
                "high": (high * is_boundary)[run_starts],
                "low": (low * is_boundary)[run_starts],
            }
        )


def _equals_previous_row(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return a mask of the rows that equal the previous row in the given columns."""
    masks = (pc.equal(batch[name][1:], batch[name][:-1]) for name in columns)
    return np.append(
        False, np.all([mask.to_numpy(zero_copy_only=False) for mask in masks], axis=0)
    )


def _window_hashes(
    batch: pa.RecordBatch, suffix_idx: np.ndarray, shift: np.ndarray, base: int
) -> np.ndarray:
    """Hash each window from its core, the core's offset, and a rolling hash of its other bytes."""

    def get_uint64_column(name: str) -> np.ndarray:
        return batch[name].to_numpy().astype(np.uint64)

    def compute_powers(factor: int) -> np.ndarray:
        return np.full(len(data) + 1, factor, np.uint64).cumprod()

    data, offsets = get_bytes_and_offsets(batch["flanks"])
    prefix_hashes = np.append(np.uint64(0), (data * compute_powers(base)[:-1]).cumsum())
    starts = offsets[suffix_idx] + shift
    ends = starts + (np.diff(offsets) - batch["windows"].to_numpy() + 1)[suffix_idx]
    flank_hash = (prefix_hashes[ends] - prefix_hashes[starts]) * compute_powers(
        pow(base, -1, 1 << 64)
    )[starts]
    core_hash = mix64(
        mix64(get_uint64_column("rank") * np.uint64(base))
        + get_uint64_column("phrases")
    )
    core_offset_hash = mix64(
        (core_hash + get_uint64_column("lead"))[suffix_idx] - shift.view(np.uint64)
    )
    return (flank_hash + core_offset_hash).view(np.int64)
