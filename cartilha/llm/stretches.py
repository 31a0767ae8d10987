"""Prefilter texts down to the candidate spans that may contain a duplicate window.

Every window fully contains a seed: the context of a sparse anchor. If that seed is unique, so is
the window. Seeds are compared by hash, and a collision only lets more text through the filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.anchors import NGRAM_BYTES, find_anchors
from cartilha.llm.batches import (
    CHUNK_BYTES,
    bounded_slices,
    mix64,
    sliding_view,
    get_bytes_and_offsets,
)
from cartilha.llm.bundles import (
    Columns,
    group_into_lists,
    bundle_by_partition,
    apply_per_partition,
    get_num_partitions,
    take,
)
from cartilha.session import materialize

_SEED_POSITIONS_SCHEMA = (
    "part int, doc array<long>, origin array<int>, offset array<int>"
)


def find_candidate_spans(
    texts: DataFrame, window_bytes: int, piece_bytes: int
) -> DataFrame:
    """Return the maximal spans that are at least one window long and contain no unique seed.

    `texts` has a unique `doc` id, its `data` and its `size` in bytes. The result has those columns
    plus `origin`, the span's offset in the text. Each duplicate window lies in exactly one span.
    """
    origin = F.col("origin")
    seed_bytes = (window_bytes + NGRAM_BYTES) // 2
    origins = F.sequence(F.lit(0), F.col("size") - 1, F.lit(piece_bytes))
    pieces = (
        texts.filter(F.col("size") >= window_bytes)
        .withColumn("origin", F.explode(origins))
        .select(
            "doc",
            "origin",
            _slice_bytes(origin, origin + piece_bytes + window_bytes - 1).alias("data"),
        )
    )
    (total_bytes,) = texts.agg(F.zeroifnull(F.sum("size"))).first()
    unique_seeds = materialize(
        _find_unique_seeds(
            pieces,
            seed_bytes,
            get_num_partitions(2 * total_bytes / (seed_bytes - NGRAM_BYTES)),
        )
    )

    offsets = F.coalesce("offset", F.array())
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(-1)), offsets).alias("before"),
        F.concat(offsets, F.array(F.length("data") - seed_bytes + 1)).alias("after"),
    )
    wide_gaps = F.filter(
        gaps, lambda gap: gap["after"] - gap["before"] + seed_bytes - 2 >= window_bytes
    )
    start = F.col("before") + 1
    end = F.col("after") + seed_bytes - 1
    return (
        pieces.join(unique_seeds.hint("shuffle_hash"), ["doc", "origin"], "left")
        .select("doc", "origin", "data", F.inline(wide_gaps))
        .select("doc", origin + start, end - start, _slice_bytes(start, end))
        .toDF("doc", "origin", "size", "data")
    )


def _find_unique_seeds(
    pieces: DataFrame, seed_bytes: int, num_partitions: int
) -> DataFrame:
    """Return, for each piece, the sorted `offset` array of its globally unique seeds."""

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = bounded_slices(
                pc.binary_length(batch["data"]).to_numpy(), CHUNK_BYTES
            )
            chunk_seeds = [_extract_seeds(batch[chunk], seed_bytes) for chunk in chunks]
            seeds = {
                name: np.concatenate([columns[name] for columns in chunk_seeds])
                for name in chunk_seeds[0]
            }
            # Two occurrences prove a duplicate, so shuffle at most two per seed from each batch.
            order = np.argsort(seeds["fingerprint"])
            fingerprints = seeds["fingerprint"][order]
            keep_indices = np.delete(
                order, np.flatnonzero(fingerprints[2:] == fingerprints[:-2])
            )
            seeds = take(seeds, np.sort(keep_indices))
            yield bundle_by_partition(seeds, seeds["fingerprint"], num_partitions)

    def filter_unique_seeds(seeds: Columns) -> pa.RecordBatch:
        _, first_indices, counts = np.unique(
            seeds.pop("fingerprint"), return_index=True, return_counts=True
        )
        seeds = take(seeds, np.sort(first_indices[counts == 1]))
        return bundle_by_partition(
            seeds, seeds["doc"] + seeds["origin"], num_partitions
        )

    def group_by_piece(seeds: Columns) -> pa.RecordBatch:
        order = np.lexsort((seeds["offset"], seeds["origin"], seeds["doc"]))
        return group_into_lists(take(seeds, order), "doc", "origin")

    all_seeds = pieces.mapInArrow(
        emit_seeds, f"{_SEED_POSITIONS_SCHEMA}, fingerprint array<long>"
    )
    unique_seeds = apply_per_partition(
        all_seeds, num_partitions, filter_unique_seeds, _SEED_POSITIONS_SCHEMA
    )
    return apply_per_partition(
        unique_seeds,
        num_partitions,
        group_by_piece,
        "doc long, origin int, offset array<int>",
    )


def _extract_seeds(pieces: pa.RecordBatch, seed_bytes: int) -> Columns:
    data, offsets = get_bytes_and_offsets(pieces["data"])
    anchors, piece_indices = find_anchors(data, offsets, seed_bytes - NGRAM_BYTES)
    blocks = sliding_view(data, "<u8")
    fingerprints = np.zeros(len(anchors), np.uint64)
    for block_offset in (
        *range(0, seed_bytes - NGRAM_BYTES, NGRAM_BYTES),
        seed_bytes - NGRAM_BYTES,
    ):
        fingerprints = mix64(fingerprints + blocks[anchors + block_offset])
    return {
        name: pieces[name].to_numpy()[piece_indices] for name in ("doc", "origin")
    } | {
        "offset": (anchors - offsets[piece_indices]).astype(np.int32),
        "fingerprint": fingerprints.view(np.int64),
    }


def _slice_bytes(start: Column, end: Column) -> Column:
    return F.substring("data", start + 1, end - start)
