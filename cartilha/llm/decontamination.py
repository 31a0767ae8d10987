"""Benchmark decontamination using SimHash over sliding windows the length of each benchmark item.

Each window's fingerprint is looked up in a multi-index of items of the same length, which returns
every item within the Hamming radius. Candidates are then verified against the actual words using
count-weighted Jaccard similarity of shingles. Windows with too few benchmark shingles to pass
verification are pruned before fingerprinting, which does not affect the results.

The benchmark is broadcast in blocks of bounded size, so the documents are never shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartilha.llm.batches import (
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    broadcast_with_code,
    iter_text_chunks,
)
from cartilha.llm.corpus import null_to_empty, nest_row, read_table, unnest_row
from cartilha.llm.hamming import (
    FINGERPRINT_BITS,
    Segment,
    unpack_bits,
    majority_fingerprint,
    build_segments,
)
from cartilha.llm.words import Words
from cartilha.session import materialize

FILTER_BITS = 23
WINDOW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window to a benchmark item.

    An exact copy of an item has the same fingerprint. At a similarity of exactly 0.8, fingerprints
    differ in 10 bits on average, and in more than 19 for about one window in a thousand.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    max_distance: int = 19
    segments: int = 8


class BenchmarkIndex:
    """A block of benchmark items, indexed by shingle count and fingerprint segment."""

    def __init__(self, ids: list, texts: pa.Array, config: MatchConfig) -> None:
        self.ids = ids
        self.matching = config
        self.words = Words.of(texts)
        segments = build_segments(config.max_distance, config.segments)
        self.segments = [(segment, np.array(segment.ball())) for segment in segments]
        hashes = self._shingle_hashes(self.words)
        self.sizes = np.maximum(
            np.diff(self.words.bounds) - config.shingle_words + 1, 0
        )
        items = np.flatnonzero(self.sizes)
        self.distinct_sizes = np.unique(self.sizes[items])

        self.known = np.zeros(1 << FILTER_BITS, bool)
        bit_counts = np.zeros((len(ids), FINGERPRINT_BITS), np.int64)
        for item in items:
            item_hashes = hashes[self.words.bounds[item] :][: self.sizes[item]]
            self.known[self._slots(item_hashes)] = True
            bit_counts[item] = unpack_bits(item_hashes).sum(axis=0)
        self.fingerprints = majority_fingerprint(bit_counts, self.sizes)

        self.tables = []
        for segment in segments:
            keys = self._keys(segment, self.sizes[items], self.fingerprints[items])
            self.tables.append((np.sort(keys), items[np.argsort(keys)]))

    def matches(self, texts: pa.Array) -> Iterator[list[dict]]:
        """For each text, yield the best-matching window of every benchmark item it contains."""
        for chunk in iter_text_chunks(texts):
            words = Words.of(chunk)
            hashes = self._shingle_hashes(words)
            cum_hits = sizes_to_offsets(self.known[self._slots(hashes)])
            for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
                shingle_end = end - self.matching.shingle_words + 1
                batches = (
                    self._possible_windows(cum_hits[start : shingle_end + 1])
                    if shingle_end > start
                    else []
                )
                candidates = [
                    hit
                    for batch in batches
                    for hit in self._near(hashes[start:shingle_end], *batch)
                ]
                yield self._verified(words, start, end, candidates)

    def _possible_windows(self, cum_hits: np.ndarray) -> list[np.ndarray]:
        """Return bounded batches of (start, item size) for windows with enough benchmark shingles.

        `cum_hits` is the cumulative count of the text's shingles that may occur in some item.
        """
        num_shingles = len(cum_hits) - 1
        threshold = self.matching.min_similarity
        num_sizes = self.distinct_sizes.searchsorted(
            (cum_hits[-1] - cum_hits[0]) / threshold + 1e-6
        )
        candidates = []
        for size in self.distinct_sizes[:num_sizes].tolist():
            width = min(size, num_shingles)
            min_hits = threshold * (size + width) / (1 + threshold) - 1e-6
            starts = np.flatnonzero(cum_hits[width:] - cum_hits[:-width] >= min_hits)
            candidates.append(np.stack([starts, np.full(len(starts), size)]))
        if not candidates:
            return []
        windows = np.concatenate(candidates, axis=1)
        windows = windows[:, np.argsort(windows[0])]
        batch_ids = (windows[0] + np.arange(windows.shape[1])) // WINDOW_BATCH_SIZE
        return (
            np.split(windows, np.flatnonzero(np.diff(batch_ids)) + 1, axis=1)
            if batch_ids.size
            else []
        )

    def _near(
        self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> set[tuple]:
        """Return (distance, start, item) for same-size items within a window's Hamming radius."""
        widths = np.minimum(sizes, len(hashes))
        offsets = starts - starts[0]
        bits = unpack_bits(hashes[starts[0] : (starts + widths).max()])
        cum_bits = np.concatenate(
            [
                np.zeros((1, FINGERPRINT_BITS), np.int32),
                bits.cumsum(axis=0, dtype=np.int32),
            ]
        )
        fingerprints = majority_fingerprint(
            cum_bits[offsets + widths] - cum_bits[offsets], widths
        )
        candidates = set()
        for (segment, flip_masks), (keys, items) in zip(self.segments, self.tables):
            probes = (
                self._keys(segment, sizes, fingerprints)[:, None] ^ flip_masks
            ).ravel()
            bucket_starts = keys.searchsorted(probes)
            counts = keys.searchsorted(probes, side="right") - bucket_starts
            window, item = (
                parent_indices(counts) // len(flip_masks),
                items[concat_ranges(bucket_starts, counts)],
            )
            distance = np.bitwise_count(fingerprints[window] ^ self.fingerprints[item])
            in_radius = distance <= self.matching.max_distance
            candidates.update(
                zip(
                    *(
                        values[in_radius].tolist()
                        for values in (distance, starts[window], item)
                    )
                )
            )
        return candidates

    def _verified(
        self, words: Words, doc_start: int, doc_end: int, candidates: list[tuple]
    ) -> list[dict]:
        best_matches: dict[int, dict] = {}
        for distance, start, item in sorted(candidates):
            best_score = best_matches[item]["similarity"] if item in best_matches else 0
            if best_score == 1:
                continue
            item_words = self.words.spelled(*self.words.bounds[item : item + 2])
            window = words.spelled(
                doc_start + start, min(doc_start + start + len(item_words), doc_end)
            )
            score = weighted_jaccard(window, item_words, self.matching.shingle_words)
            if score >= self.matching.min_similarity and score > best_score:
                span = {
                    "start": start,
                    "end": start + len(window),
                    "distance": distance,
                }
                best_matches[item] = {
                    "item_id": self.ids[item],
                    "similarity": score,
                } | span
        return list(best_matches.values())

    def _shingle_hashes(self, words: Words) -> np.ndarray:
        word_hashes = words.hashes()
        hashes = np.zeros(
            max(len(word_hashes) - self.matching.shingle_words + 1, 0), np.uint64
        )
        for offset in range(self.matching.shingle_words):
            hashes = (
                hashes * np.uint64(0x100000001B3)
                + word_hashes[offset : offset + len(hashes)]
            )
        return mix64(hashes)

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(FINGERPRINT_BITS - FILTER_BITS)).view(np.int64)

    @staticmethod
    def _keys(
        segment: Segment, sizes: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        bits = fingerprints >> np.uint64(segment.shift) & np.uint64(segment.mask)
        return sizes << segment.width | bits.astype(np.int64)


def weighted_jaccard(
    left_words: list[bytes], right_words: list[bytes], shingle_words: int
) -> float:
    """Return the weighted Jaccard similarity of the shingle counts: sum(min) / sum(max)."""
    left, right = (
        Counter(zip(*(words[offset:] for offset in range(shingle_words))))
        for words in (left_words, right_words)
    )
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = 16 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Add `matches`: the best window for each benchmark item (`item_id`, `text`) in the document.

    Each match has the `item_id` (the lowest among items with identical text), the `similarity`,
    the window's `start` and exclusive `end` word offsets, and the Hamming `distance` between the
    fingerprints. Case and punctuation are ignored. A document shorter than an item is treated as
    one window. A document or item that is null or shorter than a shingle never matches. Each
    `block_bytes` of distinct items requires one pass over the documents.
    """
    grouped_by_text = benchmark.groupBy(
        F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    items = materialize(grouped_by_text.agg(F.min("item_id").alias("id")))
    item_bytes = F.octet_length("text")
    num_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes)
    df = nest_row(docs, matches=F.array())
    doc_text = F.make_valid_utf8(F.coalesce(F.col("row")[text_col], F.lit("")))
    for block_id in range(num_blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(num_blocks)) == block_id)
        # Materialize between passes so that a task never loads more than one block.
        df = materialize(df) if block_id else df
        df = df.withColumn(
            "matches", F.concat("matches", _make_search_udf(block, config)(doc_text))
        )
    return unnest_row(df, matches=F.sort_array("matches"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving the input columns."""
    annotated = find_contamination(
        nest_row(docs, text=F.col(text_col)), benchmark, config
    )
    return unnest_row(annotated.where(F.size("matches") == 0))


def _make_search_udf(block: DataFrame, config: MatchConfig):
    items = block.toArrow()
    index = BenchmarkIndex(
        items["id"].to_pylist(), items["text"].combine_chunks(), config
    )
    broadcast_index = broadcast_with_code(block.sparkSession, index)
    span_fields = {"start": pa.int64(), "end": pa.int64(), "distance": pa.int32()}
    return_type = pa.list_(
        pa.struct(
            {"item_id": items["id"].type, "similarity": pa.float64()} | span_fields
        )
    )

    @F.arrow_udf(from_arrow_type(return_type))
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(list(broadcast_index.value.matches(texts)), return_type)

    # Mark as nondeterministic so that a filter on the matches does not evaluate the UDF twice.
    return search.asNondeterministic()


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched items and maximum similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )
