"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Grouping reads the text once and never shuffles it. Fingerprints are deduplicated before the
search, so any number of exact copies adds only one entry.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.batches import bounded_slices
from cartilha.llm.components import connected_components, spanning_forest
from cartilha.llm.corpus import null_to_empty, nest_row, read_table, unnest_row
from cartilha.llm.hamming import (
    FINGERPRINT_BITS,
    Sector,
    unpack_bits,
    majority_fingerprint,
    build_segments,
)
from cartilha.operators.joins import skew_join_dimension
from cartilha.session import materialize

HASH_SEED = 42

# Maximum number of shingles a task holds in arrays at once.
SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    The text is split on ASCII whitespace with A-Z lowercased. Each shingle of `shingle_words`
    words is hashed with XXH64, and a bit is set if it is set in more than half of the hashes. A
    shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """

    def count_set_bits(data: bytes) -> tuple[np.ndarray, int]:
        words = data.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)
        ):
            bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        return bit_counts, len(words) - width + 1

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bit_counts, shingle_counts = zip(
            *(count_set_bits(text.as_py() or b"") for text in texts)
        )
        return pa.array(
            majority_fingerprint(np.array(bit_counts), np.array(shingle_counts)).view(
                np.int64
            )
        )

    return compute_fingerprints(text.cast("binary"))


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int | None = None,
    block_size: int = 1 << 18,
) -> DataFrame:
    """Return edges with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have a `fingerprint` column of distinct values. For each sector of a
    segment's Hamming ball, a fingerprint is assigned to the cell keyed by its fixed bits (eight
    cells at distance 4). A task then enumerates bit flips, looks up candidates in the cell's table
    and verifies their full Hamming distances. Probes are therefore never shuffled, and a spanning
    forest is emitted instead of all matching pairs.

    Cells with more than `block_size` fingerprints are salted into blocks, which are searched
    pairwise. `num_segments` only affects performance; it defaults to the fewest segments that keep
    every search radius at 2 or less.
    """
    segments = build_segments(
        max_distance, num_segments or max(2, max_distance // 3 + 1)
    )
    sectors = [sector for segment in segments for sector in segment.sectors()]

    def find_near_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for sector_index in np.unique(batch["sector"]):
            member_lists = batch["members"].filter(
                batch["sector"].to_numpy() == sector_index
            )
            for chunk in bounded_slices(
                member_lists.value_lengths().to_numpy(), block_size
            ):
                members = member_lists[chunk].flatten().to_numpy().view(np.uint64)
                for pairs in sectors[sector_index].near_pairs(members, max_distance):
                    yield pairs.view(np.int64)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                spanning_forest(find_near_pairs(batch)), names=["left", "right"]
            )

    candidates_df = build_candidate_blocks(fingerprints, sectors, block_size)
    return candidates_df.mapInArrow(search_partition, "left long, right long")


def build_candidate_blocks(
    fingerprints: DataFrame, sectors: list[Sector], block_size: int
) -> DataFrame:
    """Return rows of a `sector` index and the `members` to compare, from at most two blocks."""
    cell_keys = ["sector", "cell"]
    fingerprint = F.col("fingerprint")
    masks = (
        np.array([sector.fixed for sector in sectors], np.uint64)
        .view(np.int64)
        .tolist()
    )
    cells = F.array(*(fingerprint.bitwiseAND(mask) for mask in masks))
    entries_df = fingerprints.select(fingerprint, F.posexplode(cells).alias(*cell_keys))
    block_counts_df = entries_df.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    skewed_cells_df = materialize(
        block_counts_df.filter("blocks > 1").hint("rebalance")
    )

    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64(fingerprint), num_blocks)
    other_block = F.col("other")
    return (
        skew_join_dimension(entries_df, skewed_cells_df, cell_keys)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .filter((other_block != block) | (num_blocks == 1))
        .groupBy(
            *cell_keys,
            F.least(block, other_block) * num_blocks + F.greatest(block, other_block),
        )
        .agg(F.collect_list(fingerprint).alias("members"))
        .select("sector", "members")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's key, `fingerprint` and `component_id` (the lowest key in its group).

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and each
    group is a connected component. Texts with no words, including nulls, share a fingerprint and
    therefore a group. `component_id` is null only if every key in the group is null. Other input
    columns are dropped.
    """
    clustered_df = _cluster_documents(
        docs.select(key, text).toDF("key", "text"), shingle_words, max_distance
    )
    return clustered_df.select(
        F.col("key").alias(key),
        "fingerprint",
        F.col("leader.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the lowest key in each group from `find_near_duplicate_groups`.

    Null keys sort last, and ties are broken by a content hash.
    """
    nested_df = nest_row(docs, key=F.col(key), text=F.col(text))
    clustered_df = _cluster_documents(
        nested_df.drop("row"), shingle_words, max_distance
    )
    representatives_df = materialize(
        clustered_df.filter(F.col("identity") == F.col("leader.identity"))
        .groupBy("identity")
        .count()
    )
    nested_df = nested_df.select("row", _document_digest().alias("identity"))
    unique_df = nested_df.join(
        representatives_df.filter("count = 1"), "identity", "left_semi"
    )
    tied_df = nested_df.join(
        materialize(representatives_df.filter("count > 1")), "identity", "left_semi"
    )
    deduplicated_df = tied_df.groupBy("identity").agg(
        F.min_by("row", F.md5(F.to_json("row"))).alias("row")
    )
    return unnest_row(unique_df.unionByName(deduplicated_df))


def _document_digest() -> Column:
    return F.unhex(
        F.sha2(F.concat(F.to_json(F.struct("key")), null_to_empty("text")), 224)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the digest, fingerprint and group representative (`leader`) per `key`/`text` row."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprinted_df = materialize(
        docs.select("key", _document_digest().alias("identity"), fingerprint)
    )
    sort_key = F.struct(F.col("key").isNull().alias("is_null"), "key", "identity")
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges_df = find_hamming_edges(distinct_df.select("fingerprint"), max_distance)
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    components_df = materialize(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    representatives_df = components_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    lookup_df = skew_join_dimension(
        components_df.drop("first"), representatives_df, ["root"]
    ).drop("root")
    return skew_join_dimension(fingerprinted_df, lookup_df, ["fingerprint"])


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the lowest ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
