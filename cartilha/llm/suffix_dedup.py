"""Exact substring deduplication using distributed prefix doubling.

Ranking the suffix at every byte would shuffle many times the corpus size in every round. Identical
substrings have their anchors (see `anchors`) at the same positions, so it is enough to rank the
suffixes that start at anchors, and the result is still byte-exact:

1. A window that contains a unique seed is unique. The spans between such seeds become candidates
   (see `stretches`), and identical candidates are deduplicated.
2. The anchored suffixes are ranked at increasing offsets, until they are unique or another doubling
   would exceed the window length (see `doubling`).
3. Suffixes with the same final rank share the core of their windows. The few bytes on either side
   of the core determine which of these windows are equal (see `flanks`).

No step collects all occurrences of a substring in one place, so it may occur in any fraction of
the documents.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from cartilha.llm.anchors import NGRAM_BYTES, Suffixes
from cartilha.llm.batches import (
    CHUNK_BYTES,
    bounded_slices,
    parent_indices,
    concat_ranges,
)
from cartilha.llm.bundles import get_num_partitions
from cartilha.llm.corpus import null_to_empty, nest_row, read_table, unnest_row
from cartilha.llm.doubling import rank_by_prefix_doubling
from cartilha.llm.flanks import find_unique_windows
from cartilha.llm.stretches import find_candidate_spans
from cartilha.operators.joins import skew_join_dimension
from cartilha.session import default_settings, materialize

# Each step materializes its result, so its shuffle files can be deleted as soon as it finishes.
STEP_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
REMOVAL_RESULT_TYPE = pa.struct({"removed": pa.list_(SPAN_TYPE), "kept": pa.binary()})


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    piece_bytes: int = 1 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once.

    All occurrences are removed, even overlapping ones or those within one document; a match never
    crosses a document boundary. Adds `removed` (maximal spans, with `start` and exclusive `end` in
    UTF-8 bytes), `kept_bytes`, and `kept_text`, where a partly removed character becomes U+FFFD.
    Null text is treated as empty, and repeated rows count as duplicates. Long texts are searched in
    overlapping pieces of `piece_bytes`, which bounds memory without changing the result.
    """
    if min_bytes < 2 * NGRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * NGRAM_BYTES}")
    data = F.coalesce(F.col("row")[text_col], F.lit("")).cast("binary")
    with default_settings(docs.sparkSession, STEP_SPARK_CONF):
        size = F.octet_length(null_to_empty(text_col))
        indexed_docs = materialize(
            nest_row(docs, doc=F.monotonically_increasing_id(), size=size)
        )
        texts = indexed_docs.select("doc", "size", data.alias("data"))
        spans = _find_duplicate_spans(
            find_candidate_spans(texts, min_bytes, piece_bytes), min_bytes
        )
        spans_by_doc = materialize(
            spans.groupBy("doc").agg(
                F.collect_list(F.array("start", "end")).alias("spans")
            )
        )
    removal_result = F.arrow_udf(_remove_spans, from_arrow_type(REMOVAL_RESULT_TYPE))(
        data, "spans"
    )
    return unnest_row(
        indexed_docs.join(spans_by_doc.hint("shuffle_hash"), "doc", "left").withColumn(
            "cut", removal_result
        ),
        removed=F.col("cut.removed"),
        kept_bytes=F.col("cut.kept"),
        kept_text=F.make_valid_utf8(F.col("cut.kept").cast("string")),
    )


def _find_duplicate_spans(candidates: DataFrame, window_bytes: int) -> DataFrame:
    """Return (`doc`, `start`, `end`) spans that together cover exactly the duplicate windows."""
    candidates = materialize(
        candidates.withColumn("content", F.unhex(F.sha2("data", 256)))
    )
    representative = F.min(F.struct("doc", "origin", "size", "data")).alias("one")
    distinct_candidates = materialize(
        candidates.groupBy("content")
        .agg(F.count("*").alias("copies"), representative)
        .select(
            F.monotonically_increasing_id().alias("serial"),
            "content",
            "copies",
            "one.*",
        )
    )
    # `serial` has the row number from bit 0 and the partition from bit 33; suffixes need denser ids.
    partition_id = F.shiftright("serial", 33)
    row_index = F.col("serial") % (1 << 33)
    (num_partitions,) = distinct_candidates.agg(F.max(partition_id) + 1).first()
    indexed_candidates = distinct_candidates.withColumn(
        "stretch", row_index * (num_partitions or 1) + partition_id
    )
    runs = _find_duplicate_runs(indexed_candidates, window_bytes)

    origin = F.col("origin")
    duplicate_hashes = distinct_candidates.where("copies > 1").select("content")
    full_matches = skew_join_dimension(
        candidates.drop("data"), duplicate_hashes, ["content"], "inner"
    ).select("doc", origin, origin + F.col("size"))
    partial_matches = runs.select(
        "doc", origin + F.col("first"), origin + F.col("stop") - 1 + window_bytes
    )
    return full_matches.union(partial_matches).toDF("doc", "start", "end")


def _find_duplicate_runs(candidates: DataFrame, window_bytes: int) -> DataFrame:
    """Return [`first`, `stop`) ranges of duplicate window starts in candidates that occur once."""
    max_bytes, total_bytes = candidates.agg(F.max("size"), F.sum("size")).first()
    named_suffixes = _flat_map_texts(
        candidates.select(F.col("stretch").alias("text"), "data"),
        ["data"],
        lambda data: Suffixes.of(data, window_bytes).named(),
        "phrases int, place array<int>, skip array<int>, left array<long>, right array<long>",
    )
    # A window contains about eight dense anchors.
    ranks = rank_by_prefix_doubling(
        named_suffixes,
        max_bytes or 1,
        get_num_partitions(8 * (total_bytes or 0) / window_bytes),
    )
    ranked_candidates = materialize(
        candidates.join(ranks.withColumnRenamed("text", "stretch"), "stretch")
    )
    suffix_flanks = _flat_map_texts(
        ranked_candidates.select("stretch", "data", "places", "ranks"),
        ["data", "places", "ranks"],
        lambda data, *list_columns: Suffixes.of(data, window_bytes).flanked(
            *list_columns
        ),
        "rank long, phrases int, first int, windows int, lead int, flanks binary",
    )
    unique_ranges_agg = F.collect_list(F.struct("first", "stop")).alias("lone")
    unique_windows = (
        find_unique_windows(suffix_flanks).groupBy("stretch").agg(unique_ranges_agg)
    )

    def extract_runs(
        data: pa.Array, positions: pa.Array, unique_ranges: pa.Array
    ) -> tuple[np.ndarray, dict]:
        """Return runs of duplicate windows: those of the ranked suffixes, minus the unique ones."""
        suffixes = Suffixes.of(data, window_bytes)
        suffix_indices = suffixes.at(positions)
        offsets = suffixes.offsets
        is_duplicate = np.zeros(offsets[-1], bool)
        is_duplicate[
            concat_ranges(
                suffixes.first[suffix_indices], suffixes.windows[suffix_indices]
            )
        ] = True
        starts, stops = (
            column.to_numpy() for column in unique_ranges.flatten().flatten()
        )
        text_offsets = offsets[
            parent_indices(unique_ranges.value_lengths().fill_null(0).to_numpy())
        ]
        is_duplicate[concat_ranges(text_offsets + starts, stops - starts)] = False
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        text_indices = offsets.searchsorted(starts, side="right") - 1
        return text_indices, {
            "first": starts - offsets[text_indices],
            "stop": stops - offsets[text_indices],
        }

    singletons = ranked_candidates.where("copies = 1").join(
        unique_windows, "stretch", "left"
    )
    input_cols = ["data", "places", "lone"]
    return _flat_map_texts(
        singletons.select("doc", "origin", *input_cols),
        input_cols,
        extract_runs,
        "first long, stop long",
    )


def _flat_map_texts(
    texts: DataFrame, input_cols: list[str], func: Callable, schema: str
) -> DataFrame:
    """Flat-map `func` over `input_cols`, which must include `data`, passing other columns through.

    `func` takes a chunk of texts and returns each output row's text index and the new columns.
    """
    passthrough_schema = texts.drop(*input_cols).schema

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                pc.binary_length(batch["data"]).to_numpy(), CHUNK_BYTES
            ):
                text_indices, new_columns = func(
                    *(batch[name][chunk] for name in input_cols)
                )
                passthrough_columns = {
                    name: batch[name][chunk].take(text_indices)
                    for name in passthrough_schema.names
                }
                yield pa.record_batch(passthrough_columns | new_columns)

    return texts.mapInArrow(
        expand_batches, StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and concatenate the bytes outside them."""

    def remove_from_text(data: bytes, text_spans: list[list[int]]) -> dict:
        merged: list[dict] = []
        for start, end in sorted(text_spans):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"start": start, "end": end})
        gaps = zip(
            [0, *(span["end"] for span in merged)],
            [*(span["start"] for span in merged), None],
        )
        return {
            "removed": merged,
            "kept": b"".join(data[start:end] for start, end in gaps),
        }

    return pa.array(
        [
            remove_from_text(text.as_py(), text_spans.as_py() or [])
            for text, text_spans in zip(texts, spans)
        ],
        REMOVAL_RESULT_TYPE,
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of 200 bytes or more and report byte counts per document."""
    size = F.octet_length(null_to_empty("text")).cast("long")
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
